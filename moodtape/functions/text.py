"""Whitespace handling shared by the CSV, JSON and HTML readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit

WHITESPACE = " \t\r\n"
PADDING = r"[ \t\r\n]*+"


def trim(text: Column) -> Column:
    """Strip spaces, tabs and line breaks from both ends. Spark's ``trim`` only strips spaces."""
    return btrim(text, lit(WHITESPACE))


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return text.isNull() | text.rlike(rf"\A{PADDING}\z")


def matches_trimmed(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches a regex, ignoring surrounding whitespace."""
    return text.rlike(rf"\A{PADDING}(?:{pattern}){PADDING}\z")
