"""Incremental maintenance jobs that update warehouse tables without a full rebuild."""
