"""Readers and writers for Parquet tables, CSV files, streaming sources and versioned tables."""
