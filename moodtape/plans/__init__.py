"""Batch jobs and reports.

A job takes a session and the directory of landed tables, and returns a DataFrame. Jobs that write
also take ``store_dir``, which defaults to a new subdirectory of the shared directory.
The ``sql`` directory has a DuckDB reference query for each result, which the tests compare against.
"""
