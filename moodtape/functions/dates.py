"""Date and timestamp helpers. Epoch arithmetic keeps dates in UTC in any session time zone."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    sequence,
    translate,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from moodtape.functions.numbers import parse_number
from moodtape.functions.text import PADDING, matches_trimmed

SECONDS_PER_DAY = 86_400
MILLIS_PER_DAY = SECONDS_PER_DAY * 1_000
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000
MICROS_PER_HOUR = 3_600 * 1_000_000

_DAYS_FROM_1970_THROUGH_9999 = 2_932_897
_YEAR = r"(?!0000)[0-9]{4}"
_TIME_OF_DAY = r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, discarding an optional time after a space or ``T``. Null if invalid."""
    pattern = (
        rf"\A{PADDING}({_YEAR}-[0-9]{{2}}-[0-9]{{2}})(?:{_TIME_OF_DAY})?{PADDING}\z"
    )
    return regexp_extract(text, pattern, 1).try_cast("date")


def parse_dotted_date(text: Column) -> Column:
    """Parse ``year.month.day``, with or without leading zeros. Null if invalid."""
    is_dotted = matches_trimmed(text, _YEAR + r"\.[0-9]{1,2}\.[0-9]{1,2}")
    return when(is_dotted, translate(text, ".", "-").try_cast("date"))


def parse_epoch_day(text: Column, units_per_day: int) -> Column:
    """Parse epoch seconds or milliseconds as a date. Null outside the years 1970 to 9999."""
    upper_bound = float(_DAYS_FROM_1970_THROUGH_9999 * units_per_day)
    epoch = parse_number(text, 0.0, math.nextafter(upper_bound, 0.0))
    return _epoch_to_date(floor(epoch), units_per_day)


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return _epoch_to_date(unix_seconds(instant), SECONDS_PER_DAY)


def midnight_epoch_ms(day: Column) -> Column:
    """Return midnight UTC on the given date as epoch milliseconds."""
    return unix_date(day).cast("bigint") * MILLIS_PER_DAY


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def date_range(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null if ``end < start``."""
    return when(start <= end, sequence(start, end))


def in_trailing_days(day: Column, now: Column, days: Column | int) -> Column:
    """Return whether the date's midnight falls in the ``days`` * 24 hours ending at ``now``.

    The bounds are inclusive timestamps, so the window covers ``days`` dates, or one more when
    ``now`` is exactly midnight.
    """
    age_micros = unix_micros(now) - midnight_epoch_ms(day) * 1_000
    return age_micros.between(0, lit(days).cast("bigint") * MICROS_PER_DAY)


def format_date(day: Column, separator: str = "-") -> Column:
    """Format a date as ``yyyy-MM-dd``, or with a custom separator (empty for ``yyyyMMdd``)."""
    text = day.cast("string")
    return text if separator == "-" else translate(text, "-", separator)


def _epoch_to_date(epoch: Column, units_per_day: int) -> Column:
    return date_from_unix_date(floor(epoch / units_per_day).cast("int"))
