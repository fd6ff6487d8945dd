"""Readers and writers: text formats, Parquet tables, versioned tables and run records."""
