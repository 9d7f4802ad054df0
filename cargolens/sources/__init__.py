"""Readers and writers: delimited text, fixed-width lines, JSON lines, partitioned Parquet."""
