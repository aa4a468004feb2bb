"""Readers: parquet tables, JSON-lines archives and raw feed lines."""
