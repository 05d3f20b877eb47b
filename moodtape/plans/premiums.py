"""Analyses of the local price premiums, computed from the stored history's positive values."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lag,
    last,
    log,
    regr_intercept,
    regr_slope,
    row_number,
    trunc,
    when,
)

from moodtape.functions.rounding import round_scaled
from moodtape.operators import history, premiums
from moodtape.operators.statistics import summarize_quantiles, has_multiple_values
from moodtape.sources.tables import read_table

MAX_PLAUSIBLE_PREMIUM = 25.0
MIN_PAIRS = 10


def premium_carried_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coin and gold premiums, forward-filling the FX rate over weekends and holidays."""
    running_window = history.cumulative_window("board_id")
    rate_date = F.max(when(col("fx").isNotNull(), col("date"))).over(running_window)
    legs = premiums.build_premium_legs(
        *_read_boards_and_prices(spark, data_dir)
    ).withColumns(
        {
            "fx_age_days": datediff("date", rate_date),
            "fx": last("fx", ignorenulls=True).over(running_window),
        }
    )
    rounded = round_scaled(col("premium_percent"), premiums.DECIMALS)
    return premiums.compute_asset_premiums(legs, ["fx_age_days"]).withColumn(
        "premium_percent", rounded
    )


def premium_daily_leaders(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` boards per day, ranked by absolute coin premium."""
    coin_premiums = premiums.coin_premiums(
        *_read_boards_and_prices(spark, data_dir)
    ).withColumn("premium_percent", round_scaled(col("premium"), premiums.DECIMALS))
    # A rank-only window lets each task keep just its local top N before the shuffle. Counting over
    # the same window would shuffle all boards for a date to a single task.
    rank_window = Window.partitionBy("date").orderBy(
        F.abs("premium_percent").desc(), "board_id"
    )
    ranked_premiums = coin_premiums.withColumn("place", row_number().over(rank_window))
    board_counts = coin_premiums.groupBy("date").agg(
        count("premium").alias("boards_quoted")
    )
    return (
        ranked_premiums.filter(col("place") <= top_n)
        .join(board_counts, "date")
        .select("date", "place", "board_id", "premium_percent", "boards_quoted")
    )


def premium_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p05, p50 and p95 coin premium per currency and month, across all boards."""
    boards, prices = _read_boards_and_prices(spark, data_dir)
    coin_premiums = premiums.coin_premiums(boards, prices)
    return summarize_quantiles(
        coin_premiums.join(boards.select("board_id", "fx_id"), "board_id"),
        ["fx_id", trunc("date", "month").alias("month_start")],
        col("premium"),
        {"p05": 0.05, "p50": 0.5, "p95": 0.95},
        rank_error=0.002,
    )


def premium_mean_reversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean-reversion speed of each board's coin premium.

    Each premium is regressed on that of the previous calendar day. Premiums whose absolute value
    exceeds ``MAX_PLAUSIBLE_PREMIUM`` percent are excluded as bad quotes.
    """
    premium = col("premium")
    prev_premium = col("yesterday")
    slope = col("slope")
    date_window = history.date_ordered_window("board_id")
    is_consecutive_day = datediff("date", lag("date").over(date_window)) == 1
    is_mean_reverting = (slope > 0) & (slope < 1)
    return (
        premiums.coin_premiums(*_read_boards_and_prices(spark, data_dir))
        .filter(F.abs(premium) <= MAX_PLAUSIBLE_PREMIUM)
        .withColumn(
            "yesterday", when(is_consecutive_day, lag(premium).over(date_window))
        )
        .filter(prev_premium.isNotNull())
        .groupBy("board_id")
        .agg(
            count("*").alias("pairs"),
            regr_slope(premium, prev_premium).alias("slope"),
            regr_intercept(premium, prev_premium).alias("intercept"),
            has_multiple_values(prev_premium).alias("can_fit"),
        )
        .filter((col("pairs") >= MIN_PAIRS) & col("can_fit"))
        .drop("can_fit")
        .withColumn(
            "long_run_premium", when(is_mean_reverting, col("intercept") / (1 - slope))
        )
        .withColumn(
            "half_life_days", when(is_mean_reverting, math.log(0.5) / log(slope))
        )
    )


def _read_boards_and_prices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    prices = history.stored_days(read_table(spark, data_dir, "observations")).filter(
        "value > 0"
    )
    return read_table(spark, data_dir, "boards"), prices
