"""Readers and writers for external formats: Parquet tables, workbooks, CSV and JSON."""
