"""Readers for landing tables, raw provider responses and loosely structured CSV files."""
