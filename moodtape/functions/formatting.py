"""Formatting of doubles for file output and display."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    format_number,
    get,
    lit,
    printf,
    regexp_replace,
    rpad,
    sequence,
    substring_index,
    transform,
    translate,
    when,
)

# Enough optional decimal places to represent the smallest double.
_ALL_DIGITS = "0.0" + "#" * 339


def plain_decimal(value: Column) -> Column:
    """Format a double as a round-trippable decimal string without scientific notation.

    Casting is fastest, but produces forms such as ``1.6828E8`` for magnitudes outside [1e-3, 1e7).
    """
    magnitude = F.abs(value)
    expanded = call_function("format_number", value, lit(_ALL_DIGITS))
    return when(
        (magnitude >= 1e-3) & (magnitude < 1e7), value.cast("string")
    ).otherwise(expanded)


def format_display_number(
    value: Column, decimals: int, prefix: str = "", suffix: str = ""
) -> Column:
    """Format a value for display (``$1,234.50``), rounding its decimal form half away from zero."""
    large_text = concat(_shortest_whole_number(value), lit(f"{0:.{decimals}f}"[1:]))
    rounded_text = format_number(F.round(value, decimals), decimals)
    text = when(
        F.abs(value).between(2.0**53, sys.float_info.max), large_text
    ).otherwise(rounded_text)
    return concat(lit(prefix), text, lit(suffix))


def _shortest_whole_number(value: Column) -> Column:
    """Format a large double with the fewest digits that round-trip, right-padded with zeros.

    Java's default formatting may emit more digits.
    """
    candidates = transform(
        sequence(lit(0), lit(17)),
        lambda precision: printf(concat(lit("%."), precision, lit("e")), F.abs(value)),
    )
    shortest = get(
        F.filter(candidates, lambda text: text.cast("double") == F.abs(value)), 0
    )
    digits = translate(substring_index(shortest, "e", 1), ".", "")
    padded = rpad(digits, substring_index(shortest, "e", -1).cast("int") + 1, "0")
    sign = when(value < 0, "-").otherwise("")
    return concat(sign, regexp_replace(padded, r"\B(?=(\d{3})+$)", ","))
