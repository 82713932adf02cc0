"""Readers: parquet event logs, text and CSV files, message topics."""
