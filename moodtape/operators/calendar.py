"""Trading calendars. A series trades on non-holiday weekdays, or daily if it has no calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    last,
    lead,
    lit,
    weekday,
    when,
)

from moodtape.functions.dates import date_range
from moodtape.operators.history import date_ordered_window, cumulative_window
from moodtape.sizing import broadcast_lookup

_SATURDAY = 5


def with_closure(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``closure``: ``weekend``, ``holiday``, or null if ``calendar`` trades on ``date``."""
    closures = holidays.select("calendar", col("holiday_date").alias("date")).distinct()
    closures = broadcast_lookup(closures.withColumn("closure", lit("holiday")))
    is_weekend = col("calendar").isNotNull() & (weekday("date") >= _SATURDAY)
    return df.join(closures, ["calendar", "date"], "left").withColumn(
        "closure", when(is_weekend, "weekend").otherwise(col("closure"))
    )


def on_trading_days(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Filter to rows whose ``date`` is a trading day in their ``calendar``."""
    return with_closure(df, holidays).filter("closure IS NULL").drop("closure")


def fill_forward(
    df: DataFrame, holidays: DataFrame, end_date: Column | None = None
) -> DataFrame:
    """Forward-fill each series over trading days, from its first row through its last or ``end_date``.

    ``value`` is the latest non-null value on a trading day, and ``value_date`` is its date; both
    are null before the first such value. ``is_filled`` marks forward-filled values, and
    ``is_stored`` marks days that had an input row, even one with a null value.

    Each row is exploded into the days up to the next row, so no date spine is built or joined.
    """
    date = col("date")
    trading_value = when(col("closure").isNull(), col("value"))
    running_window = cumulative_window("series_id")
    day_before_next = date_sub(lead(date).over(date_ordered_window("series_id")), 1)
    intervals = with_closure(df, holidays).select(
        "series_id",
        "calendar",
        date.alias("first_day"),
        day_before_next.alias("last_day"),
        last(trading_value, ignorenulls=True).over(running_window).alias("value"),
        F.max(when(trading_value.isNotNull(), date))
        .over(running_window)
        .alias("value_date"),
    )
    first_day = col("first_day")
    exploded_df = intervals.withColumn(
        "last_day", coalesce("last_day", first_day if end_date is None else end_date)
    ).withColumn("date", explode(date_range(first_day, col("last_day"))))
    return on_trading_days(exploded_df, holidays).select(
        "series_id",
        "date",
        "value",
        "value_date",
        (col("value_date") < date).eqNullSafe(True).alias("is_filled"),
        (date == first_day).alias("is_stored"),
    )


def find_gaps(
    df: DataFrame, holidays: DataFrame, end_date: Column | None = None
) -> DataFrame:
    """Find maximal runs of trading days with no value, starting from each series' first row."""
    is_missing = ~col("date").eqNullSafe(col("value_date"))
    missing_date = when(is_missing, col("date"))
    is_stored = col("is_stored")
    # Missing days are in the same gap exactly when they would be forward-filled from the same date.
    intervals = (
        fill_forward(df, holidays, end_date)
        .groupBy("series_id", "value_date")
        .agg(
            F.min(missing_date).alias("gap_start"),
            F.max(missing_date).alias("gap_end"),
            count_if(is_missing & ~is_stored).alias("absent_days"),
            count_if(is_missing & is_stored).alias("empty_days"),
        )
    )
    last_value_date = F.max("value_date").over(Window.partitionBy("series_id"))
    return (
        intervals.withColumn("is_open", col("value_date").eqNullSafe(last_value_date))
        .filter("gap_start IS NOT NULL")
        .drop("value_date")
    )
