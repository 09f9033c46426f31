"""Batch jobs that read their inputs from paths and write their results to paths."""
