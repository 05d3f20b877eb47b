"""Lazy transformations from DataFrames to a DataFrame. None reads a path or starts a job."""
