"""Table layout and writers for Parquet folders on shared storage."""
