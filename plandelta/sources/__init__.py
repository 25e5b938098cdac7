"""Readers for raw exports (Parquet, CSV, JSON, workbooks)."""
