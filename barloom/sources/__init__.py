"""Readers and writers for input tables, versioned Parquet outputs and CSV folders."""
