"""Readers and writers: Parquet tables, semicolon CSV files and partitioned marts."""
