"""Backfills that decode landed provider responses and market bars into typed rows per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, explode, when

from moodtape.operators import fetches
from moodtape.operators.fetches import FETCH_KEY
from moodtape.operators.runs import DAILY, get_run_days
from moodtape.sources.responses import valid_records
from moodtape.sources.tables import read_table


def market_close_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one close per series, run and day from 2000 through the run date, even if missing."""
    bars = read_table(spark, data_dir, "market_bars")
    closes = fetches.get_daily_closes(bars, _read_runs(spark, data_dir))
    return closes.withColumnRenamed("value", "close_price")


def stock_sentiment_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stock sentiment score per day from each run's first decodable response."""
    scores = fetches.get_stock_sentiment_scores(
        _read_valid_records(spark, data_dir, "stock_sentiment")
    )
    return scores.select(*FETCH_KEY, "date", col("value").cast("int").alias("score"))


def crypto_sentiment_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode crypto sentiment, keeping the last landed record per series, run and day."""
    scores = fetches.deduplicate_daily_records(
        _read_valid_records(spark, data_dir, "crypto_sentiment")
    )
    return scores.select(*FETCH_KEY, "date", col("value").cast("int").alias("score"))


def kline_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the primary exchange's daily coin closes, keeping the first where pages overlap."""
    closes = fetches.deduplicate_daily_records(
        _read_valid_records(spark, data_dir, "kline")
    )
    return closes.select(*FETCH_KEY, "date", col("value").alias("close_price"))


def market_chart_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every price point from the fallback coin provider, including duplicates."""
    points = fetches.round_coin_prices(
        _read_valid_records(spark, data_dir, "market_chart")
    )
    price = col("value").alias("price")
    return points.select("payload_id", "position", *FETCH_KEY, "date", price)


def local_candle_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode daily coin prices in local currency, keeping the last landed record per day."""
    prices = fetches.deduplicate_daily_records(
        _read_valid_records(spark, data_dir, "local_candle")
    )
    return prices.select(*FETCH_KEY, "date", col("value").alias("price"))


def gold_daily_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode local gold prices from one response per day, dated by the request, not the body."""
    prices = fetches.deduplicate_daily_records(
        _read_valid_records(spark, data_dir, "gold_daily")
    )
    return prices.select(*FETCH_KEY, "date", col("value").alias("price"))


def fx_table_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all exchange rates from the scraped table pages, from 2000 through the run date."""
    records = _read_valid_records(spark, data_dir, "fx_table")
    rates = fetches.filter_requested_range(records, _read_runs(spark, data_dir))
    return rates.select(
        "payload_id", "position", *FETCH_KEY, "date", col("value").alias("rate")
    )


def spot_ticker_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's latest valid spot prices from the local and foreign coin tickers."""
    records = _read_valid_records(spark, data_dir, "local_ticker", "foreign_ticker")
    return fetches.get_latest_spot_quotes(records).withColumnRenamed("value", "price")


def spot_page_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's latest valid FX rate and local gold price from scraped quote pages."""
    records = _read_valid_records(spark, data_dir, "fx_spot", "gold_spot")
    return fetches.get_latest_spot_quotes(records).withColumnRenamed("value", "price")


def source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices per coin and run from the primary exchange or, if it has none, the fallback."""
    daily_prices = fetches.deduplicate_daily_records(
        _read_valid_records(spark, data_dir, *fetches.COIN_FEEDS)
    )
    prices = fetches.choose_coin_source(
        daily_prices, read_table(spark, data_dir, "series_catalog")
    )
    return prices.select(*FETCH_KEY, "date", col("value").alias("price"), "feed")


def quote_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the FX rate per board currency and daily run: spot, then a recent close, or null."""
    runs = read_table(spark, data_dir, "collection_runs").filter(
        col("run_mode") == DAILY
    )
    expected_keys = (
        read_table(spark, data_dir, "boards")
        .select(col("fx_id").alias("series_id"))
        .dropna()
        .distinct()
        .withColumn("run_ids", runs.select(collect_list("run_id")).scalar())
        .select("series_id", explode("run_ids").alias("run_id"))
    )
    rates = fetches.current_rates(
        _read_valid_records(spark, data_dir, "fx_spot"),
        read_table(spark, data_dir, "market_bars"),
        get_run_days(runs),
    )
    rate = col("value")
    origin = when(rate.isNotNull(), col("origin")).otherwise("none")
    return expected_keys.join(rates, list(FETCH_KEY), "left").select(
        *FETCH_KEY, rate.alias("fx_rate"), origin.alias("origin")
    )


def _read_valid_records(spark: SparkSession, data_dir: str, *feeds: str) -> DataFrame:
    return valid_records(read_table(spark, data_dir, "raw_payloads"), feeds)


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_run_days(read_table(spark, data_dir, "collection_runs"))
