"""Readers and writers: Parquet tables, CSV files, operator deliveries and upsertable tables."""
