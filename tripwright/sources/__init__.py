"""Readers and writers: the given tables, day-partitioned Parquet tables, landed files."""
