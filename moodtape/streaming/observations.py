"""Streaming jobs over the daily observations log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, pmod, xxhash64

from moodtape.execution import cached
from moodtape.functions.bands import band_columns
from moodtape.functions.dates import utc_day
from moodtape.operators import history
from moodtape.operators.alerts import (
    detect_band_changes,
    build_changelog,
    get_active_alerts,
)
from moodtape.operators.history import DAY_KEY
from moodtape.operators.skew import fan_out_join
from moodtape.plans.history import HISTORY_SCHEMA
from moodtape.session import resolve_store_dir
from moodtape.sinks.table import MergeRule, MergeOnReadTable, StoredTable
from moodtape.sizing import filter_by_keys
from moodtape.sources.tables import read_table, stream_table
from moodtape.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_batches

CORRECTION_DAYS = 7
SERIES_BUCKETS = 32

_LATEST_SCORE_RULE = MergeRule(["series_id"], ["date", "obs_id"])
_LATE_SCHEMA = f"{HISTORY_SCHEMA}, loaded_at timestamp"
_SCORE_SCHEMA = "series_id bigint, date date, obs_id bigint, value double"
_ALERT_SCHEMA = (
    "obs_id bigint, series_id bigint, date date, score double, previous_label string, "
    "label string, entry string, batch_no bigint"
)


def stream_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert observations into the history table, accepting corrections up to seven days late.

    Rows loaded more than seven days after their date are routed to the ``late_values`` table.
    """
    root = resolve_store_dir(spark, store_dir)
    last_write_wins = MergeRule(DAY_KEY, ["obs_id"])
    history_table = MergeOnReadTable(
        spark, f"{root}/live_history", HISTORY_SCHEMA, last_write_wins, "day"
    )
    late_table = StoredTable(spark, f"{root}/late_values", _LATE_SCHEMA, ["obs_id"])
    is_late = datediff(utc_day(col("loaded_at")), "date") > CORRECTION_DAYS

    def process_batch(observations: DataFrame, batch_id: int) -> None:
        if not late_table.has_applied(batch_id):
            late_table.append(observations.filter(is_late), batch_id)
        history_table.append(observations.filter(~is_late), batch_id)

    stream = stream_table(spark, data_dir, "observations", pace.files_per_batch)
    run_batches(
        history.normalize_observations(stream), process_batch, history_table, pace
    )
    return history_table.read()


def stream_sentiment_cards(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest score for each sentiment series, with its band and colour."""
    path = f"{resolve_store_dir(spark, store_dir)}/live_cards"
    cards_table = MergeOnReadTable(spark, path, _SCORE_SCHEMA, _LATEST_SCORE_RULE, None)

    def process_batch(observations: DataFrame, batch_id: int) -> None:
        series = _read_sentiment_series(spark, data_dir)
        cards_table.append(
            _LATEST_SCORE_RULE(observations).join(series, "series_id", "semi"), batch_id
        )

    stream = stream_table(spark, data_dir, "observations", pace.files_per_batch)
    run_batches(_select_non_null_values(stream), process_batch, cards_table, pace)
    return cards_table.read().select(*DAY_KEY, *band_columns(col("value")))


def stream_band_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Log an alert whenever a sentiment series' current score moves into another band.

    ``band_alerts`` is an append-only changelog. If a batch contains out-of-order observations, only
    the affected series are recomputed from their stored scores, and the differences are logged as
    ``raised``, ``corrected`` or ``retracted``. Returns the active alerts.
    """
    root = resolve_store_dir(spark, store_dir)
    table_layout = ["series_id", "obs_id"], pmod(
        xxhash64("series_id"), lit(SERIES_BUCKETS)
    )
    alerts_table = StoredTable(
        spark, f"{root}/band_alerts", _ALERT_SCHEMA, *table_layout
    )
    scores_table = StoredTable(
        spark, f"{root}/sentiment_scores", _SCORE_SCHEMA, *table_layout
    )
    current_table = MergeOnReadTable(
        spark, f"{root}/current_scores", _SCORE_SCHEMA, _LATEST_SCORE_RULE, None
    )

    def write_alerts(
        timeline: DataFrame, published: DataFrame | None, batch_id: int
    ) -> None:
        changelog = build_changelog(detect_band_changes(timeline), published)
        alerts_table.append(changelog.withColumn("batch_no", lit(batch_id)), batch_id)

    def write_incremental_alerts(
        previous: DataFrame, scores: DataFrame, batch_id: int
    ) -> None:
        timeline = previous.unionByName(scores)
        published = None
        out_of_order = _find_out_of_order_series(previous, scores)
        if buckets := scores_table.periods_of(out_of_order):
            replayed = filter_by_keys(
                scores_table.read(buckets), out_of_order, "series_id"
            )
            timeline = timeline.join(out_of_order, "series_id", "anti").unionByName(
                replayed
            )
            published = get_active_alerts(
                filter_by_keys(alerts_table.read(buckets), out_of_order, "series_id")
            )
        with cached(timeline):
            write_alerts(timeline, published, batch_id)

    def process_batch(observations: DataFrame, batch_id: int) -> None:
        series = _read_sentiment_series(spark, data_dir)
        with cached(
            fan_out_join(observations, series, ["series_id"], split_rows=True)
        ) as scores:
            if not scores_table.has_applied(batch_id):
                scores_table.append(scores, batch_id)
            if not alerts_table.version:
                write_alerts(scores, None, batch_id)
            elif not alerts_table.has_applied(batch_id):
                with cached(
                    filter_by_keys(current_table.read(), scores, "series_id")
                ) as previous:
                    write_incremental_alerts(previous, scores, batch_id)
            current_table.append(scores, batch_id)

    stream = stream_table(spark, data_dir, "observations", pace.files_per_batch)
    run_batches(_select_non_null_values(stream), process_batch, current_table, pace)
    return get_active_alerts(alerts_table.read())


def _select_non_null_values(observations: DataFrame) -> DataFrame:
    normalized = history.normalize_observations(observations)
    return normalized.filter("value IS NOT NULL").select(*DAY_KEY, "obs_id", "value")


def _read_sentiment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = read_table(spark, data_dir, "series_catalog")
    return catalog.filter(history.is_sentiment()).select("series_id")


def _find_out_of_order_series(current: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Return the series with an incoming ``obs_id`` at or below that of their current score."""
    min_obs_ids = new_scores.groupBy("series_id").agg(
        F.min("obs_id").alias("first_new")
    )
    return (
        min_obs_ids.join(current, "series_id")
        .filter("first_new <= obs_id")
        .select("series_id")
    )
