"""Batch jobs and reports that operate on DataFrames and stored tables, independent of the directory layout."""
