"""Writers for Parquet tables, CSV exports and versioned copies of CSV files.

Spark's overwrite mode clears its target before writing, so a job that fails midway also loses the
old data. Every writer here has Spark write to a new directory and then commits a small manifest
that points to it. Nothing is modified in place or deleted.
"""
