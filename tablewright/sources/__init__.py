"""Data sources: external Parquet tables, numbered batches and CSV files."""
