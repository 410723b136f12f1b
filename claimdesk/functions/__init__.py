"""Column expressions: local time, strict parsing, text normalization, geometry and safe arithmetic."""
