"""Analyses of sentiment scores: their bands over time and their relationship to prices."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, first, lag, lead, log, when

from moodtape.functions import bands
from moodtape.functions.numbers import positive_or_null
from moodtape.functions.prices import percent_change
from moodtape.operators import history
from moodtape.operators.align import Leg, align, stack
from moodtape.operators.history import DAY_KEY
from moodtape.operators.statistics import correlation, smooth_exponentially
from moodtape.sources.tables import read_table

# Each value is a (sentiment slot, price slot) pair to compare.
MARKETS = {"stock": ("sentiment", "sp500"), "crypto": ("crypto_sentiment", "bitcoin")}
SENTIMENT_PRICE_PAIRS = {
    **{price: ("sentiment", price) for price in ("nasdaq", "sp500", "vix")},
    **{
        price: ("crypto_sentiment", price)
        for price in ("bitcoin", "ethereum", "solana", "ripple")
    },
}


def band_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored sentiment day's integer score, band and colour (null if no value)."""
    return _read_sentiment_days(spark, data_dir).select(
        *DAY_KEY, *bands.band_columns(col("value"))
    )


def band_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each series' runs of consecutive scores in one band, with the next run's band."""
    label = col("label")
    is_band_change = ~label.eqNullSafe(
        lag(label).over(history.date_ordered_window("series_id"))
    )
    spell_window = Window.partitionBy("series_id").orderBy("spell")
    return (
        _read_days_with_bands(spark, data_dir)
        .withColumn("starts_spell", is_band_change)
        .withColumn(
            "spell",
            count_if("starts_spell").over(history.cumulative_window("series_id")),
        )
        .groupBy("series_id", "spell", "label")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("points"),
            avg("value").alias("mean_score"),
        )
        .withColumn("next_label", lead(label).over(spell_window))
        .select(
            "series_id",
            "start_date",
            "end_date",
            label,
            "points",
            "mean_score",
            "next_label",
        )
    )


def sentiment_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily count and share of series in each band, per sentiment kind."""
    counts_df = (
        _read_days_with_bands(spark, data_dir).groupBy("kind", "date", "label").count()
    )
    total = F.sum("count").over(Window.partitionBy("kind", "date"))
    shares_df = counts_df.withColumn("share", col("count") / total)
    return shares_df.withColumnRenamed("count", "series_count")


def smoothed_sentiment(
    spark: SparkSession, data_dir: str, weight: float = 0.1
) -> DataFrame:
    """Return each valid score (0-100) with the exponential moving average over its full series."""
    scores_df = history.get_valid_sentiment_scores(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "series_catalog"),
    )
    return smooth_exponentially(scores_df, weight).withColumnRenamed("value", "score")


def band_forward_returns(
    spark: SparkSession, data_dir: str, horizon_days: int = 30, tolerance_days: int = 7
) -> DataFrame:
    """Summarize each market's forward returns over ``horizon_days`` by sentiment band.

    If the market is closed on the horizon date, use the next price within ``tolerance_days``.
    """
    forward_window = history.date_range_window(
        horizon_days, horizon_days + tolerance_days, "board_id", "market"
    )
    price, change = col("price"), col("change")
    return (
        _read_scores_and_prices(spark, data_dir, "market", MARKETS)
        .withColumn("change", percent_change(first(price).over(forward_window), price))
        .filter(col("score").isNotNull() & change.isNotNull())
        .groupBy("board_id", "market", bands.band_label(col("score")).alias("label"))
        .agg(
            count("*").alias("cases"),
            avg(change).alias("mean_return"),
            avg((change > 0).cast("int")).alias("share_up"),
        )
    )


def band_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alternating signals per market: buy in the lowest band, then sell in the highest."""
    date_window = history.date_ordered_window("board_id", "market")
    signal, price = col("signal"), col("price")
    trade_return = when(
        signal == "sell", percent_change(price, lag(price).over(date_window))
    )
    return (
        _read_scores_and_prices(spark, data_dir, "market", MARKETS)
        .withColumn("signal", bands.band_advice(col("score")))
        .filter(signal.isNotNull())
        .withColumn("is_turn", signal != lag(signal, default="sell").over(date_window))
        .filter("is_turn")
        .select(
            "board_id",
            "market",
            "date",
            signal,
            "score",
            price,
            trade_return.alias("return_percent"),
        )
    )


def sentiment_price_correlation(
    spark: SparkSession, data_dir: str, min_samples: int = 3
) -> DataFrame:
    """Correlate each charted price's log returns with changes in its chart's sentiment score."""
    date_window = history.date_ordered_window("board_id", "series")
    score, price = col("score"), col("price")
    change_cols = {
        "score_step": score - lag(score).over(date_window),
        "price_step": log(price / lag(price).over(date_window)),
    }
    return (
        _read_scores_and_prices(spark, data_dir, "series", SENTIMENT_PRICE_PAIRS)
        .filter(bands.is_valid_score(score))
        .withColumns(change_cols)
        .filter("score_step IS NOT NULL")
        .groupBy("board_id", "series")
        .agg(
            count("*").alias("step_count"),
            correlation(col("score_step"), col("price_step")).alias("correlation"),
        )
        .filter(col("step_count") >= min_samples)
    )


def _read_sentiment_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.get_sentiment_days(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "series_catalog"),
    )


def _read_days_with_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    daily_df = _read_sentiment_days(spark, data_dir).filter("value IS NOT NULL")
    return daily_df.withColumn("label", bands.band_label(col("value")))


def _read_scores_and_prices(
    spark: SparkSession,
    data_dir: str,
    label_col: str,
    slot_pairs: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Return each positive ``price`` and its nullable ``score`` per board, slot pair and date."""
    daily_df = history.valued_days(read_table(spark, data_dir, "observations"))
    legs = {slot: Leg(slot) for pair in slot_pairs.values() for slot in pair}
    columns_by_pair = {
        name: {"score": col(score_slot), "price": positive_or_null(col(price_slot))}
        for name, (score_slot, price_slot) in slot_pairs.items()
    }
    wide_df = align(read_table(spark, data_dir, "boards"), daily_df, legs)
    return stack(wide_df, ["board_id", "date"], label_col, columns_by_pair).filter(
        "price IS NOT NULL"
    )
