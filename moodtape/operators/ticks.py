"""Validation, daily closes and as-of lookups for streamed spot quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, struct, unix_seconds

from moodtape.functions.dates import MICROS_PER_HOUR, micros_between, utc_day
from moodtape.functions.numbers import positive_or_null
from moodtape.operators.dedupe import keep_last
from moodtape.operators.skew import with_preceding_max

LATE_ALLOWANCE_MICROS = 7 * 24 * MICROS_PER_HOUR
TICK_ORDER = ("quoted_at", "tick_id")

_SEGMENT_SECONDS = 60


def arrival_delay_micros() -> Column:
    """Return the microseconds between a tick's quote time and its first arrival."""
    return micros_between(col("quoted_at"), col("received_at"))


def is_on_time() -> Column:
    """Return whether a tick arrived within the allowed lateness of seven days.

    Unlike a watermark, this depends only on the tick itself and not on arrival order.
    """
    return arrival_delay_micros() <= LATE_ALLOWANCE_MICROS


def filter_valid_ticks(ticks: DataFrame, *extra_cols: Column) -> DataFrame:
    """Keep ticks with a quote time and a valid positive price, and add the quote's UTC ``date``."""
    quoted_at = col("quoted_at")
    return ticks.filter(
        quoted_at.isNotNull() & positive_or_null(col("price")).isNotNull()
    ).select(
        "series_id",
        utc_day(quoted_at).alias("date"),
        "quoted_at",
        "tick_id",
        "price",
        *extra_cols,
    )


def get_closing_ticks(valid_ticks: DataFrame) -> DataFrame:
    """Return the last of ``valid_ticks`` for each series and day."""
    return keep_last(valid_ticks, ["series_id", "date"], TICK_ORDER)


def join_price_as_of(
    lookups: DataFrame,
    ticks: DataFrame,
    max_age_hours: int,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """As-of join: add the ``price`` of the latest tick of ``series_id`` at or before ``quoted_at``.

    Lookups without a tick in the last ``max_age_hours`` are dropped. Ticks and lookups are sorted
    into one timeline per series, so each tick is processed once however many lookups follow it.
    Skewed series are split into one-minute segments. Passing ``sizes``, the ``count`` of each
    series' ticks and lookups, avoids an extra scan to detect skew.
    """
    quotes = ticks.select(
        "series_id", "quoted_at", struct(*TICK_ORDER, "price").alias("tick")
    )
    is_lookup = col("tick").isNull()
    timeline = with_preceding_max(
        lookups.unionByName(quotes, allowMissingColumns=True),
        key="series_id",
        order=["quoted_at", is_lookup],
        segment=floor(unix_seconds("quoted_at") / _SEGMENT_SECONDS),
        value=col("tick"),
        output="latest",
        sizes=sizes,
    )
    age_micros = micros_between(col("latest.quoted_at"), col("quoted_at"))
    matched = timeline.filter(
        is_lookup & (age_micros <= max_age_hours * MICROS_PER_HOUR)
    )
    return matched.select(*lookups.columns, "latest.price")
