"""General DataFrame operators that know nothing about lost property."""
