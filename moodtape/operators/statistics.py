"""Per-series and per-group statistics that need more than one built-in aggregate."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    covar_pop,
    date_from_unix_date,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pandas_udf,
    percentile_approx,
    pmod,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
)


def summarize_quantiles(
    df: DataFrame,
    keys: Sequence[Column | str],
    value: Column,
    quantiles: Mapping[str, float],
    rank_error: float,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute each group's count ``n``, ``also`` aggregates and named quantiles of ``value``.

    Each quantile is one of the group's values, with a rank error of at most ``rank_error * n``.
    Tasks build mergeable sketches, so a group may be of any size.
    """
    sketch = percentile_approx(value, list(quantiles.values()), round(1 / rank_error))
    quantile_cols = {
        name: col("quantiles")[index] for index, name in enumerate(quantiles)
    }
    summary = df.groupBy(*keys).agg(
        count(value).alias("n"), *also, sketch.alias("quantiles")
    )
    return summary.withColumns(quantile_cols).drop("quantiles")


def has_multiple_values(value: Column) -> Column:
    """Return whether a group's values differ, without the rounding error of a variance check."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Return a group's Pearson correlation, or null where ``corr`` would divide by zero."""
    ratio = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_multiple_values(x) & has_multiple_values(y), ratio)


def with_trailing_range(daily_df: DataFrame, window_days: int) -> DataFrame:
    """Add ``low`` and ``high``, the series' min and max in the ``window_days`` ending on ``date``.

    Spark recomputes a sliding frame for every row, which is slow for wide frames. With dates split
    into blocks of ``window_days``, each frame is the head of the row's own block plus the tail of
    the previous block. That takes two running aggregates, regardless of the window size.
    """
    value, is_tail = col("value"), col("is_tail")
    epoch_day = unix_date("date")
    restored_day = col("block") * window_days + col("offset")
    block = Window.partitionBy("series_id", "block")
    head = block.orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    tail = block.orderBy(desc("offset")).rangeBetween(Window.unboundedPreceding, -1)
    tail_value = when(is_tail, value)
    return (
        daily_df.withColumn("is_tail", explode(lit([False, True])))
        .withColumn("block", floor(epoch_day / window_days) + is_tail.cast("int"))
        .withColumn("offset", pmod(epoch_day, window_days))
        .drop("date")  # Recoverable from block and offset, so keep it out of the sorts.
        .withColumns(
            {"low": F.min(tail_value).over(tail), "high": F.max(tail_value).over(tail)}
        )
        .where(~is_tail)
        .withColumns(
            {
                "low": least("low", F.min(value).over(head)),
                "high": greatest("high", F.max(value).over(head)),
            }
        )
        .withColumn("date", date_from_unix_date(restored_day.cast("int")))
        .select(*daily_df.columns, "low", "high")
    )


def smooth_exponentially(daily_df: DataFrame, alpha: float) -> DataFrame:
    """Return ``value`` per series and day with ``smoothed``, its exponential moving average.

    ``alpha`` is the weight of the current value. The recurrence can't be expressed as a window
    function, so each series is passed to pandas as one array. ``daily_df`` must have one row per
    series and day, so that the array size is bounded by the date range.
    """

    @pandas_udf("array<double>")
    def compute_ewma(series: pd.Series) -> pd.Series:
        lengths = series.map(len).to_numpy()
        values = pd.Series(np.concatenate(series.to_list()))
        by_series = values.groupby(np.repeat(np.arange(len(series)), lengths))
        smoothed = by_series.ewm(alpha=alpha, adjust=False).mean().to_numpy()
        return pd.Series(np.split(smoothed, lengths.cumsum()[:-1]))

    points = col("points")
    return (
        daily_df.groupBy("series_id")
        .agg(sort_array(collect_list(struct("date", "value"))).alias("points"))
        .select(
            "series_id", points["date"].alias("date"), points["value"].alias("value")
        )
        .withColumn("smoothed", compute_ewma("value"))
        .select("series_id", inline(arrays_zip("date", "value", "smoothed")))
    )


def clip_outliers(
    daily_df: DataFrame, key: str, value: Column, num_stddevs: float
) -> DataFrame:
    """Sigma-clip each key: remove values beyond ``num_stddevs`` from the mean until convergence.

    Returns the count ``n``, the number ``removed``, the number of ``rounds`` and the final bounds
    ``low`` and ``high``. ``daily_df`` must have one row per key and day, so that the date range
    bounds a key's size and all its iterations can run in one task instead of one shuffle each.
    """

    def sigma_clip(values: np.ndarray) -> tuple[int, int, int, float, float]:
        inliers, rounds = values, 0
        while True:
            mean = inliers.mean()
            cutoff = num_stddevs * inliers.std()
            is_outlier = np.abs(inliers - mean) > cutoff
            if not is_outlier.any():
                return (
                    len(values),
                    len(values) - len(inliers),
                    rounds,
                    mean - cutoff,
                    mean + cutoff,
                )
            inliers, rounds = inliers[~is_outlier], rounds + 1

    @pandas_udf("n bigint, removed bigint, rounds int, low double, high double")
    def sigma_clip_udf(series: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(sigma_clip, series), columns=["n", "removed", "rounds", "low", "high"]
        )

    # Sorted input makes the floating-point sums independent of the order in which rows arrive.
    arrays = daily_df.groupBy(key).agg(sort_array(collect_list(value)).alias("values"))
    return arrays.select(key, sigma_clip_udf("values").alias("clipped")).select(
        key, "clipped.*"
    )
