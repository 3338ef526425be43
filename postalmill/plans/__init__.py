"""Batch jobs and reports that take input DataFrames and target tables."""
