"""Batch jobs that write tables. Each takes input DataFrames and a target catalog and schema."""
