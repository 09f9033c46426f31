"""Readers and writers for text files, the Parquet dataset and batch-updated tables."""
