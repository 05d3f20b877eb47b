"""Data quality checks on the stored history (calendars, gaps, outliers) and validated publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    last,
    log,
    sequence,
    when,
)

from moodtape.execution import cached, run_concurrently
from moodtape.functions.bands import is_valid_score
from moodtape.functions.dates import utc_day
from moodtape.operators import calendar, history
from moodtape.operators.history import DAY_KEY
from moodtape.operators.statistics import clip_outliers, summarize_quantiles
from moodtape.session import resolve_store_dir
from moodtape.sinks.table import StoredTable
from moodtape.sources.tables import read_table

LARGE_MOVE_THRESHOLD = 0.25
REJECTION_REASONS = ("off_calendar", "missing", "out_of_range")

REJECTED_SCHEMA = "series_id bigint, date date, value double, reason string"
PUBLISHED_SCHEMA = "series_id bigint, date date, value double, is_filled boolean"

# An HLL sketch with 2^14 buckets has a standard error of 0.8%.
_SKETCH_BITS = 14


def trading_day_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' values on its trading days. Other days are dropped, not shifted."""
    daily_df = _read_days_with_catalog(spark, data_dir).filter("value IS NOT NULL")
    return calendar.on_trading_days(daily_df, _read_holidays(spark, data_dir)).select(
        *DAY_KEY, "value"
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill every trading day in each series' range, recording each value's source date."""
    filled_df = calendar.fill_forward(
        _read_days_with_catalog(spark, data_dir), _read_holidays(spark, data_dir)
    )
    return filled_df.select(*DAY_KEY, "value", "value_date", "is_filled")


def check_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored days on which the series' market was closed for a weekend or holiday."""
    daily_df = _read_days_with_catalog(spark, data_dir).filter("calendar IS NOT NULL")
    closed_df = calendar.with_closure(daily_df, _read_holidays(spark, data_dir)).filter(
        "closure IS NOT NULL"
    )
    return closed_df.select(*DAY_KEY, col("closure").alias("reason"), "value")


def check_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive trading days with no value in each series.

    Values are expected through the latest date across all series, so a stalled feed is reported
    as an open gap.
    """
    latest_date = (
        read_table(spark, data_dir, "observations").select(F.max("obs_date")).scalar()
    )
    daily_df = _read_days_with_catalog(spark, data_dir)
    return calendar.find_gaps(daily_df, _read_holidays(spark, data_dir), latest_date)


def check_outliers(
    spark: SparkSession, data_dir: str, move_threshold: float = LARGE_MOVE_THRESHOLD
) -> DataFrame:
    """Flag out-of-range scores, non-positive prices and relative moves above ``move_threshold``."""
    value = col("value")
    previous = col("previous")
    preceding_window = history.date_ordered_window("series_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    reason = (
        when(history.is_sentiment(), when(~is_valid_score(value), "score_range"))
        .when(value <= 0, "non_positive")
        .when(F.abs(value / previous - 1) > move_threshold, "large_move")
    )
    return (
        _read_days_with_catalog(spark, data_dir)
        .filter(value.isNotNull())
        .withColumn(
            "previous",
            last(when(value > 0, value), ignorenulls=True).over(preceding_window),
        )
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .withColumn("previous_value", when(col("reason") == "large_move", previous))
        .select(*DAY_KEY, "reason", "value", "previous_value")
    )


def daily_move_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of absolute daily returns per price kind, for tuning outlier thresholds."""
    abs_return = F.abs(col("value") / col("previous") - 1)
    quantiles = {"p50": 0.5, "p99": 0.99, "p999": 0.999}
    return summarize_quantiles(
        _read_consecutive_prices(spark, data_dir),
        ["kind"],
        abs_return,
        quantiles,
        0.0001,
    )


def outlier_clipping(
    spark: SparkSession, data_dir: str, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute each price series' normal log-return range by clipping until no outliers remain."""
    log_return = log(col("value") / col("previous"))
    clipped_df = clip_outliers(
        _read_consecutive_prices(spark, data_dir), "series_id", log_return, num_stddevs
    )
    return clipped_df.withColumnsRenamed(
        {"n": "moves", "low": "low_move", "high": "high_move"}
    )


def active_series_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct series with a live value per day and trailing week, to detect outages.

    Each day is aggregated into one HLL sketch, and the weekly count is the union of seven.
    """
    observations_df = history.normalize_observations(
        read_table(spark, data_dir, "observations")
    )
    loaded_on = col("loaded_on")
    daily_sketches_df = (
        observations_df.filter("origin = 'live' AND value IS NOT NULL")
        .groupBy(utc_day(col("loaded_at")).alias("loaded_on"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("series_id", _SKETCH_BITS).alias("series"),
        )
    )
    is_same_day = col("load_date") == loaded_on
    return (
        daily_sketches_df.withColumn(
            "load_date", explode(sequence(loaded_on, date_add(loaded_on, 6)))
        )
        .groupBy("load_date")
        .agg(
            F.max(when(is_same_day, col("rows"))).alias("row_count"),
            F.max(when(is_same_day, hll_sketch_estimate("series"))).alias("series_day"),
            hll_sketch_estimate(hll_union_agg("series")).alias("series_week"),
        )
        .filter("row_count IS NOT NULL")
    )


def validated_publish(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish a gap-free trading-day table, quarantine invalid rows, and report per series.

    If no rows pass validation, the previously published table is left unchanged.
    """
    root = resolve_store_dir(spark, store_dir)
    rejected_table = StoredTable(
        spark, f"{root}/rejected_days", REJECTED_SCHEMA, DAY_KEY
    )
    published_table = StoredTable(
        spark, f"{root}/clean_history", PUBLISHED_SCHEMA, DAY_KEY
    )
    holidays_df = _read_holidays(spark, data_dir)

    value = col("value")
    in_range = when(history.is_sentiment(), is_valid_score(value)).otherwise(value > 0)
    reason = (
        when(col("closure").isNotNull(), "off_calendar")
        .when(value.isNull(), "missing")
        .when(~in_range, "out_of_range")
    )
    daily_df = calendar.with_closure(
        _read_days_with_catalog(spark, data_dir), holidays_df
    )
    previous_version = published_table.version
    with cached(
        daily_df.select(*DAY_KEY, "calendar", value, reason.alias("reason"))
    ) as flagged_df:
        clean_df = calendar.fill_forward(
            flagged_df.filter("reason IS NULL"), holidays_df
        )
        run_concurrently(
            spark,
            {
                "quarantine": lambda: rejected_table.rewrite(
                    flagged_df.filter("reason IS NOT NULL")
                ),
                "publish": lambda: published_table.overwrite_unless_empty(clean_df),
            },
        )

    published_df = (
        published_table.read()
        if published_table.version > previous_version
        else published_table.read(())
    )
    catalog_df = read_table(spark, data_dir, "series_catalog")
    return _build_quality_report(catalog_df, rejected_table.read(), published_df)


def _build_quality_report(
    catalog_df: DataFrame, rejected_df: DataFrame, published_df: DataFrame
) -> DataFrame:
    is_filled = col("is_filled")
    conditions = {name: col("reason") == name for name in REJECTION_REASONS}
    conditions |= {"accepted": ~is_filled, "filled": is_filled}
    totals_df = (
        published_df.unionByName(rejected_df.drop("value"), allowMissingColumns=True)
        .groupBy("series_id")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
            avg("value").alias("mean_value"),
        )
    )
    return (
        catalog_df.select("series_id")
        .join(totals_df, "series_id", "left")
        .fillna(0, list(conditions))
    )


def _read_days_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog_df = read_table(spark, data_dir, "series_catalog").select(
        "series_id", "kind", "calendar"
    )
    daily_df = history.stored_days(read_table(spark, data_dir, "observations"))
    return daily_df.join(catalog_df, "series_id")


def _read_consecutive_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    prices_df = history.price_days(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "series_catalog"),
    )
    return history.with_previous_value(prices_df).filter("previous IS NOT NULL")


def _read_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_holidays")
