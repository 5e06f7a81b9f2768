"""Readers and writers for Parquet tables, CSV exports and write-once outputs."""
