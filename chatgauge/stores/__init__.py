"""Parquet tables maintained by the jobs. Each table assumes a single writer at a time."""
