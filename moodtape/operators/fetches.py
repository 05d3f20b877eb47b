"""Reduce decoded records and landed bars to the values each run fetched for each series.

Results have one ``value`` per ``series_id``, ``run_id`` and, unless they are spot quotes, ``date``.
Each run is processed independently. ``runs`` arguments come from
:func:`moodtape.operators.runs.get_run_days`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    col,
    datediff,
    lit,
    max_by,
    rint,
    struct,
    when,
)

from moodtape.functions.numbers import finite_or_null
from moodtape.functions.rounding import round_exact, round_scaled
from moodtape.operators.dedupe import select_preferred_source, keep_last
from moodtape.sources.feeds import DedupStrategy, get_feeds_by_dedup_strategy

HISTORY_START = dt.date(2000, 1, 1)
COIN_DECIMALS = 4
RATE_FALLBACK_DAYS = 5
PRIMARY_COIN_FEED = "kline"
FALLBACK_COIN_FEED = "market_chart"
COIN_FEEDS = (PRIMARY_COIN_FEED, FALLBACK_COIN_FEED)

FETCH_KEY = ("series_id", "run_id")
PRECEDENCE_COLUMNS = ("response_rank", "time", "record_rank")


def filter_requested_range(
    df: DataFrame, runs: DataFrame, start: dt.date = HISTORY_START
) -> DataFrame:
    """Keep rows of known runs dated from ``start`` through the run day."""
    in_range = df.join(runs, "run_id").filter(
        col("date").between(lit(start), col("run_day"))
    )
    return in_range.select(*df.columns)


def filter_from_first_fetched_date(df: DataFrame, reference: DataFrame) -> DataFrame:
    """Keep rows dated on or after their run's earliest date in ``reference``."""
    first_dates = reference.groupBy("run_id").agg(F.min("date").alias("first_day"))
    # Safe to broadcast: one row per run, and the run count only grows with calendar time.
    filtered = df.join(broadcast(first_dates), "run_id").filter("date >= first_day")
    return filtered.select(*df.columns)


def get_daily_closes(
    bars: DataFrame, runs: DataFrame, skip_missing: bool = False
) -> DataFrame:
    """Return the last landed close per fetch and day, including nulls unless ``skip_missing``."""
    closes = filter_requested_range(_select_closes(bars), runs)
    if skip_missing:
        closes = closes.filter("value IS NOT NULL")
    return keep_last(closes, [*FETCH_KEY, "date"], ["bar_id"]).drop("bar_id")


def get_latest_closes(bars: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each fetch's latest close, even if null, with no fallback to an earlier day."""
    closes = filter_requested_range(_select_closes(bars), runs)
    return keep_last(closes, FETCH_KEY, ["date", "bar_id"]).select(*FETCH_KEY, "value")


def with_precedence(records: DataFrame) -> DataFrame:
    """Add the ranks in ``PRECEDENCE_COLUMNS``, which sort each day's preferred record last."""
    feed = col("feed")
    payload_id = col("payload_id")
    position = col("position")
    prefer_last = feed.isin(get_feeds_by_dedup_strategy(DedupStrategy.LAST_LANDED))
    prefer_first = feed.isin(get_feeds_by_dedup_strategy(DedupStrategy.FIRST_LANDED))
    ranks = {
        # Bitwise NOT reverses integer order and, unlike arithmetic negation, can't overflow.
        "response_rank": when(prefer_last, payload_id).otherwise(
            bitwise_not(payload_id)
        ),
        "record_rank": when(prefer_first, -position).otherwise(position),
    }
    return records.withColumns(ranks)


def deduplicate_daily_records(records: DataFrame) -> DataFrame:
    """Keep the highest-precedence record per ``feed``, fetch and day, with its ``payload_id``."""
    keys = [*FETCH_KEY, "date", "feed"]
    winner = max_by(struct("value", "payload_id"), struct(*PRECEDENCE_COLUMNS)).alias(
        "winner"
    )
    deduplicated = (
        with_precedence(records).groupBy(*keys).agg(winner).select(*keys, "winner.*")
    )
    return round_coin_prices(deduplicated)


def get_latest_spot_quotes(records: DataFrame) -> DataFrame:
    """Return the latest valid quote per ``feed`` and fetch, even if a later response failed."""
    keys = ["feed", *FETCH_KEY]
    quotes = records.select(*keys, "value", "payload_id")
    return keep_last(quotes, keys, ["payload_id"]).drop("payload_id")


def get_stock_sentiment_scores(records: DataFrame) -> DataFrame:
    """Return rounded daily scores from each fetch's first decoded ``stock_sentiment`` response."""
    first_response = select_preferred_source(
        deduplicate_daily_records(records), FETCH_KEY, col("payload_id")
    )
    return first_response.withColumn("value", rint("value")).drop("payload_id")


def round_coin_prices(records: DataFrame) -> DataFrame:
    """Apply each coin feed's rounding rule, leaving other feeds unchanged."""
    feed, value = col("feed"), col("value")
    rounded = (
        when(feed == PRIMARY_COIN_FEED, round_exact(value, COIN_DECIMALS))
        .when(feed == FALLBACK_COIN_FEED, round_scaled(value, COIN_DECIMALS))
        .otherwise(value)
    )
    return records.withColumn("value", rounded)


def filter_payloads_without_primary(
    payloads: DataFrame, records: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Keep the payloads of fetches that have no eligible primary coin price in ``records``."""
    primary_keys = (
        records.filter(col("feed") == PRIMARY_COIN_FEED).select(*FETCH_KEY).distinct()
    )
    return payloads.join(
        primary_keys.join(_get_listed_series(catalog), "series_id"),
        list(FETCH_KEY),
        "anti",
    )


def choose_coin_source(daily_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep each fetch's primary coin prices if there are any, otherwise its fallback prices.

    The primary exchange is only eligible for series that have a symbol in the catalog. Selected
    prices get ``coin`` as their ``source``; other rows pass through with their feed as the source.
    """
    feed = col("feed")
    candidates = (
        daily_df.join(_get_listed_series(catalog), "series_id", "left")
        .filter((feed != PRIMARY_COIN_FEED) | col("is_listed"))
        .withColumn("source", when(feed.isin(*COIN_FEEDS), "coin").otherwise(feed))
    )
    chosen = select_preferred_source(
        candidates, [*FETCH_KEY, "source"], feed == FALLBACK_COIN_FEED
    )
    return chosen.select(*FETCH_KEY, "date", "value", "feed", "source")


def current_rates(
    spot_records: DataFrame, bars: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return each fetch's exchange rate and ``origin``: the scraped ``spot``, else a ``close``.

    The fallback is the latest close in the five days ending on the run day, even if it is null.
    A scraped zero is a valid quote and doesn't trigger the fallback.
    """
    spot = spot_records.select(
        *FETCH_KEY,
        "value",
        lit(True).alias("is_spot"),
        col("payload_id").alias("landed"),
    )
    closes = (
        _select_closes(bars)
        .join(runs, "run_id")
        .filter(datediff("run_day", "date").between(0, RATE_FALLBACK_DAYS - 1))
        .withColumns({"is_spot": lit(False), "landed": col("bar_id")})
        .select(*spot.columns, "date")
    )
    candidates = spot.unionByName(closes, allowMissingColumns=True)
    preferred = keep_last(candidates, FETCH_KEY, ["is_spot", "date", "landed"])
    origin = when(col("is_spot"), "spot").otherwise("close")
    return preferred.select(*FETCH_KEY, "value", origin.alias("origin"))


def _get_listed_series(catalog: DataFrame) -> DataFrame:
    return catalog.filter("symbol != ''").select(
        "series_id", lit(True).alias("is_listed")
    )


def _select_closes(bars: DataFrame) -> DataFrame:
    return bars.select(
        *FETCH_KEY,
        col("bar_date").alias("date"),
        finite_or_null(col("close_price")).alias("value"),
        "bar_id",
    )
