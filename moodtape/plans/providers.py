"""Provider monitoring: failed responses, backfill gaps and provisional closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lead,
    max_by,
    when,
)

from moodtape.functions.dates import date_range, utc_day
from moodtape.functions.prices import percent_change
from moodtape.operators.fetches import PRIMARY_COIN_FEED
from moodtape.operators.history import date_ordered_window
from moodtape.operators.runs import DAILY, FULL, get_latest_run_start, get_run_days
from moodtape.plans.decoding import source_fallback
from moodtape.session import resolve_store_dir
from moodtape.sinks.table import StoredTable
from moodtape.sources import responses
from moodtape.sources.feeds import is_gold_market_closed
from moodtape.sources.tables import read_table

QUARANTINE_SCHEMA = "payload_id bigint, position int, feed string, series_id bigint, run_id bigint, reason string"


def payload_quarantine(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine and return every response and record that yields no data, with the reason.

    Position 0 denotes an entire response. ``payload_id`` references the raw payload.
    """
    path = f"{resolve_store_dir(spark, store_dir)}/payload_quarantine"
    quarantine = StoredTable(
        spark, path, QUARANTINE_SCHEMA, ["payload_id", "position"], period=None
    )
    validation_results = responses.validate_records(
        read_table(spark, data_dir, "raw_payloads")
    )
    quarantine.rewrite(validation_results.filter("reason IS NOT NULL"))
    return quarantine.read()


def provider_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses, HTTP errors, valid records and series without data per run and feed."""
    reason = col("reason")
    series_stats = (
        responses.validate_records(read_table(spark, data_dir, "raw_payloads"))
        .groupBy("run_id", "feed", "series_id")
        .agg(
            # Count each response once: it has either a row at position 0 or a first record.
            count_if(col("position") <= 1).alias("payloads"),
            count_if(reason == "http_error").alias("http_errors"),
            count_if(reason.isNull()).alias("valid_records"),
        )
    )
    return series_stats.groupBy("run_id", "feed").agg(
        F.sum("payloads").alias("payloads"),
        F.sum("http_errors").alias("http_errors"),
        F.sum("valid_records").alias("valid_records"),
        count("*").alias("series_asked"),
        count_if(series_stats["valid_records"] == 0).alias("series_empty"),
    )


def gold_backfill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates that the per-day gold backfill must retry, with their attempt counts.

    Every date from a series' first request through the latest full run is expected. A date is
    resolved by either a valid price or a market-closed response.
    """
    payloads = read_table(spark, data_dir, "raw_payloads")
    requests = payloads.filter("feed = 'gold_daily' AND request_date IS NOT NULL")
    is_resolved = responses.has_valid_record(["gold_daily"]) | is_gold_market_closed(
        col("document")
    )
    requested_dates = (
        responses.with_documents(requests)
        .groupBy("series_id", col("request_date").alias("date"))
        .agg(
            count("*").alias("attempts"),
            (count_if(is_resolved) > 0).alias("is_settled"),
        )
    )

    full_runs = read_table(spark, data_dir, "collection_runs").filter(
        col("run_mode") == FULL
    )
    end_date = utc_day(get_latest_run_start(full_runs))
    request_date = col("date")
    expected_date = col("day")
    gap_end = date_sub(lead(request_date).over(date_ordered_window("series_id")), 1)
    return (
        requested_dates.filter(request_date <= end_date)
        .withColumn("until", gap_end)
        .withColumn("until", coalesce("until", end_date))
        .withColumn("day", explode(date_range(request_date, col("until"))))
        .filter((expected_date > request_date) | ~col("is_settled"))
        .withColumn(
            "attempts",
            when(expected_date == request_date, col("attempts")).otherwise(0),
        )
        .select("series_id", expected_date.alias("date"), "attempts")
    )


def provisional_close_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coin closes stored intraday by a daily run that differ from a later run's settled price.

    The daily upsert only writes its own run date, so these remain stale until the next full run.
    """
    runs = get_run_days(read_table(spark, data_dir, "collection_runs"))
    run_id = col("run_id")
    run_day = col("run_day")
    date = col("date")
    provisional_run = when((col("run_mode") == DAILY) & (run_day == date), run_id)
    settled_run = when(run_day > date, run_id)
    is_primary = col("feed") == PRIMARY_COIN_FEED
    feed_changed = max_by(is_primary, provisional_run) != max_by(
        is_primary, settled_run
    )

    provisional_price = col("provisional_price")
    settled_price = col("settled_price")
    return (
        source_fallback(spark, data_dir)
        .join(runs, "run_id")
        .groupBy("series_id", "date")
        .agg(
            max_by("price", provisional_run).alias("provisional_price"),
            max_by("price", settled_run).alias("settled_price"),
            F.max(settled_run).alias("settled_run_id"),
            feed_changed.alias("feed_changed"),
        )
        .filter(provisional_price != settled_price)
        .select(
            "series_id",
            "date",
            provisional_price,
            settled_price,
            "settled_run_id",
            percent_change(provisional_price, settled_price).alias("error_percent"),
            "feed_changed",
        )
    )
