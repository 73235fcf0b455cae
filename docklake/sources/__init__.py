"""Data sources: HTTP endpoints, folders of JSON and CSV files, and folders of Parquet tables."""
