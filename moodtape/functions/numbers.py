"""Numeric parsing. Missing values are always null; NaN and infinity are never returned."""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    regexp_extract,
    regexp_substr,
    replace,
    rint,
    when,
)

from moodtape.functions.text import PADDING, matches_trimmed

# Spark's cast also accepts "NaN", "1d" and hex floats, so validate against this pattern first.
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

MAX_DOUBLE = sys.float_info.max


def finite_or_null(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return when(F.abs(value) < math.inf, value)


def positive_or_null(value: Column) -> Column:
    """Return the value if it is finite and positive, as a valid price must be, otherwise null."""
    return when((value > 0) & (value < math.inf), value)


def parse_number(
    text: Column, low: float = -MAX_DOUBLE, high: float = MAX_DOUBLE
) -> Column:
    """Parse a double with optional sign, fraction and exponent. Null if invalid or out of range."""
    value = text.try_cast("double")
    return when(matches_trimmed(text, DECIMAL) & value.between(low, high), value)


def require_number(text: Column) -> Column:
    """Parse like :func:`parse_number`, but fail the job on invalid input. Nulls pass through."""
    parse_error = raise_error(concat(lit("not a number: "), text))
    return when(text.isNotNull(), coalesce(parse_number(text), parse_error))


def parse_whole_number(text: Column) -> Column:
    """Parse an integral value as a 32-bit integer: ``68.0`` gives 68 and ``41.5`` gives null."""
    value = text.try_cast("double")
    is_integer = matches_trimmed(text, DECIMAL) & (value == rint(value))
    return when(is_integer, value.try_cast("int"))


def parse_localized_number(text: Column) -> Column:
    """Parse a number that may use commas as thousands separators."""
    return parse_number(replace(text, lit(",")))


def leading_number(text: Column) -> Column:
    """Parse the numeric prefix of the text: ``12.5 est`` gives 12.5."""
    prefix = regexp_substr(text, lit(rf"\A{PADDING}{DECIMAL}"))
    return finite_or_null(prefix.try_cast("double"))


def leading_integer(text: Column) -> Column:
    """Parse the signed integer prefix of the text, if it fits in 32 bits: ``44.9`` gives 44."""
    return regexp_extract(text, rf"\A{PADDING}([+-]?[0-9]+)", 1).try_cast("int")


def first_number_text(text: Column) -> Column:
    """Extract the first sequence of digits, commas and dots, or an empty string if none exists."""
    return regexp_extract(text, "[0-9,.]+", 0)
