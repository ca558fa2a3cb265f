"""Readers of the bookstore tables and scans of raw files (JSON, CSV, Parquet, text, binary)."""
