"""Read the append-only observation log as daily series.

Every operator first deduplicates the log to one row per series and day with a map-side aggregate.
A series' size is then bounded by its date range, however often it was rewritten, which makes a
window or an array per series safe. ``deduplicate_days_by_series`` only pre-aggregates skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    desc,
    element_at,
    explode,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    row_number,
    sequence,
    sort_array,
    unix_date,
    when,
)

from moodtape.functions.bands import is_valid_score
from moodtape.functions.dates import date_range, utc_day
from moodtape.functions.numbers import finite_or_null
from moodtape.operators import skew
from moodtape.operators.dedupe import keep_first, keep_last
from moodtape.sizing import broadcast_lookup, prune_unused_keys

SENTIMENT_KINDS = ("stock_sentiment", "crypto_sentiment")
DAY_KEY = ("series_id", "date")


def is_sentiment() -> Column:
    """Return whether a catalog row describes sentiment scores rather than prices."""
    return col("kind").isin(*SENTIMENT_KINDS)


def date_ordered_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date."""
    return Window.partitionBy(*keys).orderBy("date")


def cumulative_window(*keys: str) -> WindowSpec:
    """Return a date-ordered window over the current and all preceding rows of each key."""
    return date_ordered_window(*keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def date_range_window(start: int, end: int, *keys: str) -> WindowSpec:
    """Return a per-key window from ``start`` through ``end`` calendar days after a row's date."""
    return Window.partitionBy(*keys).orderBy(unix_date("date")).rangeBetween(start, end)


def normalize_observations(observations: DataFrame) -> DataFrame:
    """Rename the log's columns to match the stored table, and null out NaN and infinite values."""
    return observations.select(
        "series_id",
        col("obs_date").alias("date"),
        finite_or_null(col("obs_value")).alias("value"),
        "origin",
        "obs_id",
        "loaded_at",
    )


def stored_days(observations: DataFrame) -> DataFrame:
    """Return the last written ``value`` per ``series_id`` and ``date``, which may be null."""
    log = normalize_observations(observations).select(*DAY_KEY, "value", "obs_id")
    return keep_last(log, DAY_KEY, ["obs_id"]).drop("obs_id")


def deduplicate_days_by_series(observations: DataFrame) -> DataFrame:
    """Return ``stored_days`` partitioned by series, using one shuffle instead of two.

    Duplicates are rare, so it is cheaper to deduplicate after that shuffle. An initial scan of the
    ids finds skewed series that would overload a task, and those are deduplicated before it.
    """
    skewed = skew.find_skewed_keys(
        observations, ["series_id"], skew.ROWS_PER_SHARD
    ).collect()
    is_skewed = coalesce(
        col("series_id").isin([row.series_id for row in skewed]), lit(False)
    )
    # An observation without an id can't be ordered, so its value is treated as null.
    value = when(col("obs_id").isNotNull(), col("value")).alias("value")
    log = normalize_observations(observations.filter(~is_skewed)).select(
        *DAY_KEY, value, "obs_id"
    )
    pre_aggregated = stored_days(observations.filter(is_skewed))
    recency_window = Window.partitionBy(*DAY_KEY).orderBy(desc("obs_id"))
    # Fix the partition count: AQE would coalesce by compressed size, ignoring downstream sorts.
    num_partitions = int(
        observations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        log.unionByName(pre_aggregated, allowMissingColumns=True)
        .repartition(num_partitions, "series_id")
        .withColumn("recency", row_number().over(recency_window))
        .filter("recency = 1")
        .select(*DAY_KEY, "value")
    )


def valued_days(observations: DataFrame) -> DataFrame:
    """Return the stored daily rows that have a non-null value."""
    return stored_days(observations).filter("value IS NOT NULL")


def get_sentiment_days(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the stored daily rows of the sentiment series, with their ``kind``."""
    return _of_series(stored_days(observations), catalog.filter(is_sentiment()))


def get_valid_sentiment_scores(
    observations: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the daily sentiment rows whose value is between 0 and 100."""
    return get_sentiment_days(observations, catalog).filter(
        is_valid_score(col("value"))
    )


def price_days(
    observations: DataFrame, catalog: DataFrame, by_series: bool = False
) -> DataFrame:
    """Return the daily price rows that have a positive value, with their ``kind``.

    With ``by_series`` the result is partitioned by series, so per-series windows need no shuffle.
    """
    daily_df = (
        deduplicate_days_by_series(observations)
        if by_series
        else stored_days(observations)
    )
    return _of_series(daily_df.filter("value > 0"), catalog.filter(~is_sentiment()))


def with_previous_value(daily_df: DataFrame) -> DataFrame:
    """Add ``previous``, the value of the series' preceding row, regardless of any date gap."""
    return daily_df.withColumn(
        "previous", lag("value").over(date_ordered_window("series_id"))
    )


def get_latest_rows(daily_df: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` rows of each series, with ``recency`` 1 for the newest."""
    recency_window = Window.partitionBy("series_id").orderBy(desc("date"))
    ranked = daily_df.withColumn("recency", row_number().over(recency_window))
    return ranked.filter(col("recency") <= count)


def coalesce_origins(observations: DataFrame, origins: Sequence[str]) -> DataFrame:
    """Return each day's value and ``origin`` from the first of ``origins`` where it is non-null."""
    log = normalize_observations(observations).filter(col("origin").isin(*origins))
    origin_names = lit(list(origins))
    ranked = log.select(
        *DAY_KEY,
        array_position(origin_names, col("origin")).alias("rank"),
        "value",
        "obs_id",
    )
    latest = keep_last(ranked, [*DAY_KEY, "rank"], ["obs_id"]).filter(
        "value IS NOT NULL"
    )
    origin = element_at(origin_names, col("rank").cast("int"))
    return keep_first(latest, DAY_KEY, ["rank"]).select(
        *DAY_KEY, "value", origin.alias("origin")
    )


def get_latest_as_of(observations: DataFrame, as_of_times: DataFrame) -> DataFrame:
    """Return each series' latest ``date`` and ``value`` among rows loaded as of each ``moment``.

    To avoid replicating the log for every as-of time, each version of a day gets the interval of
    as-of times during which it could be the latest, and only those intervals are exploded.
    """
    indexed_times = _index_moments(as_of_times)
    time_index = col("turn")
    log = _with_first_visible_index(
        normalize_observations(observations), indexed_times
    ).select(*DAY_KEY, "turn", "value", "obs_id")
    versions = keep_last(log, [*DAY_KEY, "turn"], ["obs_id"]).repartition("series_id")

    version_window = Window.partitionBy(*DAY_KEY).orderBy("turn")
    versions = versions.select(
        *DAY_KEY,
        time_index,
        max_by("value", "obs_id").over(version_window).alias("value"),
        lead(time_index).over(version_window).alias("replaced_at"),
    ).filter("value IS NOT NULL")

    date_window = Window.partitionBy("series_id").orderBy(unix_date("date").desc())
    final_index = when(col("replaced_at").isNull(), time_index)
    outdated_at = F.min(final_index).over(
        date_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    end = least(
        "replaced_at",
        "outdated_at",
        indexed_times.select(F.max(time_index) + 1).scalar(),
    )
    candidates = versions.withColumn("outdated_at", outdated_at).withColumn("end", end)
    valid_indices = when(time_index < col("end"), sequence(time_index, col("end") - 1))
    candidates = candidates.select(
        *DAY_KEY, "value", explode(valid_indices).alias("turn")
    )

    latest = keep_last(candidates, ["series_id", "turn"], ["date"])
    return latest.join(broadcast_lookup(indexed_times), "turn").select(
        "moment", *DAY_KEY, "value"
    )


def _of_series(daily_df: DataFrame, series: DataFrame) -> DataFrame:
    series = series.select("series_id", "kind")
    return prune_unused_keys(daily_df, series, "series_id").join(series, "series_id")


def _index_moments(as_of_times: DataFrame) -> DataFrame:
    """Index the distinct as-of times, of which there are only a few per day.

    ``turn`` is the zero-based index of each ``moment``, and ``before`` is the previous ``moment``.
    """
    sorted_times = as_of_times.select(
        sort_array(collect_set("moment")).alias("in_order")
    )
    return sorted_times.select(
        "in_order", posexplode("in_order").alias("turn", "moment")
    ).select("turn", "moment", get("in_order", col("turn") - 1).alias("before"))


def _with_first_visible_index(log: DataFrame, indexed_times: DataFrame) -> DataFrame:
    """Add ``turn``, the first as-of index where a row is visible, via an equi-join on load day."""
    as_of = col("moment")
    prev_as_of = col("before")
    loaded_at = col("loaded_at")
    days_covered = date_range(utc_day(coalesce(prev_as_of, as_of)), utc_day(as_of))
    intervals = indexed_times.withColumn("load_day", explode(days_covered))
    first_day = indexed_times.select(utc_day(F.min(as_of))).scalar()
    return (
        log.withColumn("load_day", greatest(utc_day(loaded_at), first_day))
        .join(broadcast_lookup(intervals), "load_day")
        .filter((loaded_at <= as_of) & (prev_as_of.isNull() | (loaded_at > prev_as_of)))
    )
