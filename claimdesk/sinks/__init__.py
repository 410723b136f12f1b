"""Sinks for Parquet tables that are validated before they are published to readers."""
