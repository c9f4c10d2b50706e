"""Readers and writers: Parquet and delimited-text extracts, lookups and result tables."""
