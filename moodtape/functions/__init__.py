"""Column expressions that use only Spark's built-in functions.

All are independent of the session time zone, ANSI mode and system locale.
"""
