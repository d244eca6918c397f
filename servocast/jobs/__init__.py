"""Batch jobs that take DataFrames as input and write to caller-supplied destinations."""
