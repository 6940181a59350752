"""Readers that turn REST responses, CSV, JSON, databases and Parquet into raw rows."""
