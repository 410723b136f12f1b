"""Readers for raw files, the landing tables and the station register."""
