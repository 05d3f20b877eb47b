"""Upserts, exports and reports for the long-term history of all series.

Observations are deduplicated by series and date (last write wins). Null, NaN and infinite values
are treated as missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, max_by, min_by, trunc, when

from moodtape.functions.dates import in_trailing_days, utc_day
from moodtape.functions.numbers import require_number
from moodtape.functions.prices import percent_change
from moodtape.operators import history
from moodtape.operators.align import Leg, align, stack
from moodtape.operators.history import DAY_KEY
from moodtape.operators.runs import get_latest_run_start
from moodtape.plans.dashboard import PERIOD_DAYS, ALL_TIME_PERIOD
from moodtape.session import resolve_store_dir
from moodtape.sinks.csv_export import CsvExport
from moodtape.sinks.table import StoredTable
from moodtape.sizing import broadcast_lookup
from moodtape.sources.tables import SLOTS, read_table

HISTORY_SCHEMA = (
    "series_id bigint, date date, value double, origin string, obs_id bigint"
)
INITIAL_LOAD_CUTOFF = dt.datetime(2025, 2, 1, tzinfo=dt.UTC)


def history_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    increment_from: dt.datetime = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Upsert observations loaded at or after ``increment_from`` into the history table.

    A missing table is first initialized from earlier observations. The last write for a date
    replaces the whole row, however late it arrives. Only the affected months are rewritten.
    """
    table = StoredTable(
        spark, f"{resolve_store_dir(spark, store_dir)}/history", HISTORY_SCHEMA, DAY_KEY
    )
    observations = history.normalize_observations(
        read_table(spark, data_dir, "observations")
    )
    is_new = col("loaded_at") >= increment_from
    if table.is_empty:
        table.upsert(observations.filter(~is_new), ["obs_id"])
    table.upsert(observations.filter(is_new), ["obs_id"])
    return table.read()


def csv_series_export(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export every series as date-sorted CSV and return the lines read back from the files."""
    export = CsvExport(spark, f"{resolve_store_dir(spark, store_dir)}/exports/history")
    export.write(
        history.stored_days(read_table(spark, data_dir, "observations")), "series_id"
    )
    lines = export.read_numbered(
        "series_id bigint, date string, value string", "series_id"
    )
    return lines.select(
        "series_id",
        "line_no",
        col("date").alias("date_text"),
        require_number(col("value")).alias("value"),
    )


def revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily values that differ from their first version, with the revision lag in days."""
    first_reported = col("first_reported")
    last_reported = col("last_reported")
    return (
        history.normalize_observations(read_table(spark, data_dir, "observations"))
        .groupBy(*DAY_KEY)
        .agg(
            min_by("value", "obs_id").alias("first_reported"),
            max_by("value", "obs_id").alias("last_reported"),
            F.count("*").alias("versions"),
            max_by("loaded_at", "obs_id").alias("loaded_at"),
        )
        .filter(~first_reported.eqNullSafe(last_reported))
        .withColumn("change_percent", percent_change(last_reported, first_reported))
        .withColumn("days_late", datediff(utc_day(col("loaded_at")), "date"))
        .drop("loaded_at")
    )


def history_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest value as of each run's start, excluding later corrections."""
    runs = read_table(spark, data_dir, "collection_runs")
    run_starts = runs.select("run_id", col("started_at").alias("moment"))
    as_of_values = history.get_latest_as_of(
        read_table(spark, data_dir, "observations"), run_starts
    )
    age_days = datediff(utc_day(col("moment")), "date")
    return as_of_values.join(broadcast_lookup(run_starts), "moment").select(
        "run_id", *DAY_KEY, "value", age_days.alias("age_days")
    )


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and the date range of valid values per catalog series, even if empty."""
    valid_date = when(col("value").isNotNull(), col("date"))
    series_stats = (
        history.normalize_observations(read_table(spark, data_dir, "observations"))
        .groupBy(*DAY_KEY)
        .agg(F.count("*").alias("versions"), max_by("value", "obs_id").alias("value"))
        .groupBy("series_id")
        .agg(
            F.sum("versions").alias("stored_rows"),
            F.count("*").alias("stored_days"),
            F.count("value").alias("valued_days"),
            F.min(valid_date).alias("first_date"),
            F.max(valid_date).alias("last_date"),
        )
    )
    catalog = read_table(spark, data_dir, "series_catalog").select("series_id", "kind")
    coverage = catalog.join(series_stats, "series_id", "left")
    return coverage.fillna(0, ["stored_rows", "stored_days", "valued_days"])


def latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest close (possibly null) and latest non-null value, with dates."""
    valid_date = when(col("value").isNotNull(), col("date"))
    daily_values = history.stored_days(read_table(spark, data_dir, "observations"))
    return daily_values.groupBy("series_id").agg(
        F.max("date").alias("last_date"),
        max_by("value", "date").alias("last_close"),
        F.max(valid_date).alias("valid_date"),
        max_by("value", valid_date).alias("valid_value"),
    )


def latest_n(spark: SparkSession, data_dir: str, count: int = 200) -> DataFrame:
    """Return the most recent ``count`` daily values for each series."""
    daily_values = history.valued_days(read_table(spark, data_dir, "observations"))
    return history.get_latest_rows(daily_values, count)


def trailing_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point count, value range and percent change per series and chart period."""
    now = get_latest_run_start(read_table(spark, data_dir, "collection_runs"))
    periods = {
        name: {"is_inside": in_trailing_days(col("date"), col("now"), days)}
        for name, days in PERIOD_DAYS.items()
    }
    periods[ALL_TIME_PERIOD] = {"is_inside": lit(True)}
    # Repartition before stacking so each row is shuffled once rather than once per period.
    daily_values = history.valued_days(
        read_table(spark, data_dir, "observations")
    ).repartition("series_id")
    return (
        stack(
            daily_values.withColumn("now", now), [*DAY_KEY, "value"], "period", periods
        )
        .filter("is_inside")
        .groupBy("series_id", "period")
        .agg(
            F.count("*").alias("points"),
            min_by("value", "date").alias("start_value"),
            max_by("value", "date").alias("end_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .withColumn(
            "change_percent", percent_change(col("end_value"), col("start_value"))
        )
    )


def weekly_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to weekly OHLC values for all-time charts. Weeks start on Monday."""
    daily_values = history.valued_days(read_table(spark, data_dir, "observations"))
    return daily_values.groupBy(
        "series_id", trunc("date", "week").alias("week_start")
    ).agg(
        F.count("*").alias("points"),
        min_by("value", "date").alias("open_value"),
        F.max("value").alias("high_value"),
        F.min("value").alias("low_value"),
        max_by("value", "date").alias("close_value"),
    )


def board_history_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each board's thirteen series into columns, for every date on which any has a value."""
    daily_values = history.valued_days(read_table(spark, data_dir, "observations"))
    return align(
        read_table(spark, data_dir, "boards"),
        daily_values,
        {slot: Leg(slot) for slot in SLOTS},
    )


def splice_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each live series from its archive, filling gaps without overwriting live values."""
    return history.coalesce_origins(
        read_table(spark, data_dir, "observations"), ["live", "archive"]
    )
