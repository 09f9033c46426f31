"""Utilities for long-running or skewed Spark jobs: snapshots, salting and iteration."""
