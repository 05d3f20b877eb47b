"""Trend, range and drawdown features of the price series, as inputs for new market indicators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from moodtape.functions.prices import percent_change
from moodtape.operators import history
from moodtape.operators.statistics import with_trailing_range
from moodtape.sources.tables import read_table


def rolling_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30- and 90-day moving averages, 365-day range and drawdown for each positive price.

    Windows span calendar days and end on the current row's date, so there is no look-ahead bias.
    """
    value = col("value")

    def moving_average(days: int) -> Column:
        return (
            avg(value)
            .over(history.date_range_window(1 - days, 0, "series_id"))
            .alias(f"mean_{days}")
        )

    prices = history.price_days(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "series_catalog"),
        by_series=True,
    )
    running_max = F.max(value).over(
        history.date_range_window(Window.unboundedPreceding, 0, "series_id")
    )
    return with_trailing_range(prices, 365).select(
        *history.DAY_KEY,
        value,
        moving_average(30),
        moving_average(90),
        col("low").alias("low_365"),
        col("high").alias("high_365"),
        percent_change(value, running_max).alias("drawdown_percent"),
    )
