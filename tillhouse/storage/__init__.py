"""Data lake tables, stored as plain Parquet on any Hadoop-compatible file system."""
