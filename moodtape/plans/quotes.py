"""Batch analyses of the spot quotes, the largest and most skewed of the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from moodtape.execution import materialize
from moodtape.functions.prices import percent_change, premium_percent
from moodtape.operators import history, ticks
from moodtape.operators.align import stack, subscriptions
from moodtape.operators.history import DAY_KEY
from moodtape.operators.skew import fan_out_join
from moodtape.operators.statistics import summarize_quantiles
from moodtape.sizing import prune_unused_keys
from moodtape.sources.tables import read_table

MAX_QUOTE_AGE_HOURS = 120
RECONCILIATION_TOLERANCE_PERCENT = 1.0


def intraday_premium(
    spark: SparkSession, data_dir: str, max_age_hours: int = MAX_QUOTE_AGE_HOURS
) -> DataFrame:
    """Compute the coin premium per local quote, using the as-of foreign quote and FX rate.

    The default maximum age of five days keeps an exchange rate valid over a long weekend.
    """
    slots = ["local_coin", "bitcoin", "fx"]
    boards_df = read_table(spark, data_dir, "boards")
    boards_df = boards_df.select("board_id", *(f"{slot}_id" for slot in slots)).dropna()
    valid_ticks_df = ticks.filter_valid_ticks(
        read_table(spark, data_dir, "ticks")
    ).drop("date")
    subscribers_df = boards_df.withColumnRenamed("local_coin_id", "series_id")

    # The quotes are read several times, so materialize them to deduplicate only once.
    quotes_df = materialize(
        prune_unused_keys(
            valid_ticks_df, subscriptions(boards_df, slots), "series_id"
        ).distinct()
    )
    local_quotes_df = fan_out_join(
        quotes_df, subscribers_df, ["series_id"], split_rows=True
    )
    local_quotes_df = local_quotes_df.withColumnRenamed("price", "local_price")

    key_cols = ["board_id", "tick_id", "quoted_at", "local_price"]
    legs = {
        "foreign_price": {"series_id": col("bitcoin_id")},
        "fx_rate": {"series_id": col("fx_id")},
    }
    # A series is looked up once per local quote for every board that uses it.
    quote_counts_df = materialize(quotes_df.groupBy("series_id").count())
    lookup_counts_df = stack(
        fan_out_join(quote_counts_df, subscribers_df, ["series_id"]),
        ["count"],
        "leg",
        legs,
    )
    key_counts_df = quote_counts_df.unionByName(lookup_counts_df.drop("leg"))
    joined_df = ticks.join_price_as_of(
        stack(local_quotes_df, key_cols, "leg", legs),
        quotes_df,
        max_age_hours,
        key_counts_df,
    )
    premium = premium_percent(col("local_price"), col("foreign_price"), col("fx_rate"))
    return (
        joined_df.groupBy(*key_cols)
        .agg(*(F.max(when(col("leg") == leg, col("price"))).alias(leg) for leg in legs))
        .dropna(subset=list(legs))
        .withColumn("premium_percent", premium)
    )


def close_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's closing quote against the stored daily value."""
    closes_df = ticks.get_closing_ticks(
        ticks.filter_valid_ticks(read_table(spark, data_dir, "ticks"))
    )
    stored_df = history.valued_days(read_table(spark, data_dir, "observations"))
    price, value = col("price"), col("value")
    difference = percent_change(value, price)
    status = (
        when(value.isNull(), "not_stored")
        .when(F.abs(difference) <= RECONCILIATION_TOLERANCE_PERCENT, "agrees")
        .otherwise("differs")
    )
    return closes_df.join(stored_df, list(DAY_KEY), "left").select(
        *DAY_KEY,
        price.alias("tick_close"),
        value.alias("stored_value"),
        difference.alias("difference_percent"),
        status.alias("verdict"),
    )


def tick_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay quantiles per series and count ticks too late for streaming jobs."""
    delays_df = (
        read_table(spark, data_dir, "ticks")
        .filter("quoted_at IS NOT NULL")
        .select("series_id", "tick_id", ticks.arrival_delay_micros().alias("delay"))
        .distinct()
    )
    delay = col("delay")
    return summarize_quantiles(
        delays_df,
        ["series_id"],
        delay,
        {"p50_micros": 0.5, "p99_micros": 0.99},
        rank_error=0.0005,
        also=[count_if(delay > ticks.LATE_ALLOWANCE_MICROS).alias("too_late")],
    )
