"""Joins and running aggregates that handle data skew.

A popular coin is on a third of all boards and makes up a large share of all quotes. These operators
detect such skewed keys and split only those into shards; all other keys are handled as usual. No
row is ever dropped, and the result doesn't depend on which keys were split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from moodtape.sizing import fits_broadcast

# A key outside the top 10,000 holds under a ten-thousandth of the rows, so it isn't split.
MAX_BUSY_KEYS = 10_000
MAX_SHARDS = 4_096
SUBSCRIBERS_PER_SHARD = 500
ROWS_PER_SHARD = 200_000


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], per_shard: int, weight_col: str | None = None
) -> DataFrame:
    """Return the keys with more than ``per_shard`` rows and the number of ``shards`` each needs.

    If ``weight_col`` is given, it is summed instead of counting rows. At most ``MAX_BUSY_KEYS``
    keys are returned, so the result is always safe to broadcast.
    """
    count = col("count")
    total = F.sum(weight_col) if weight_col else F.count("*")
    skewed_keys = df.groupBy(*keys).agg(total.alias("count")).filter(count > per_shard)
    skewed_keys = skewed_keys.orderBy(count.desc(), *keys).limit(MAX_BUSY_KEYS)
    num_shards = least(ceil(count / per_shard), lit(MAX_SHARDS)).cast("int")
    return broadcast(skewed_keys.select(*keys, num_shards.alias("shards")))


def repartition_by_day(df: DataFrame) -> DataFrame:
    """Repartition by series and date to rebalance after a step that partitioned by series.

    A broadcast ``fan_out_join`` multiplies rows within their existing partitions. The partition
    count is fixed because AQE would otherwise coalesce them based on their size before the join.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, "series_id", "date")


def fan_out_join(
    df: DataFrame, subscribers: DataFrame, keys: Sequence[str], split_rows: bool = False
) -> DataFrame:
    """Inner-join each subscriber, usually a board, to all rows of the series it subscribes to.

    AQE detects skew from a join's input size, and misses a small partition of subscribers whose
    output is huge. So if ``subscribers`` is too large to broadcast, its skewed keys are salted. Set
    ``split_rows`` if the rows per key are also unbounded, as with quotes but not daily values.
    """
    if fits_broadcast(subscribers):
        return df.join(broadcast(subscribers), list(keys))

    salt_cols = ["subscriber_shard"]
    skewed_keys = find_skewed_keys(subscribers, keys, SUBSCRIBERS_PER_SHARD)
    right, left = _salt_skewed_keys(subscribers, df, skewed_keys, keys, salt_cols[-1])
    if split_rows:
        salt_cols.append("row_shard")
        left, right = _salt_skewed_keys(
            left, right, find_skewed_keys(df, keys, ROWS_PER_SHARD), keys, salt_cols[-1]
        )
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


def join_lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table that has one row per key, handling skewed join keys.

    Unless the table can be broadcast, ``df`` is scanned twice, first to find its skewed keys.
    """
    if fits_broadcast(table):
        return df.join(broadcast(table), list(keys), how)
    left, right = _salt_skewed_keys(
        df, table, find_skewed_keys(df, keys, ROWS_PER_SHARD), keys, "row_shard"
    )
    return left.join(right, [*keys, "row_shard"], how).drop("row_shard")


def with_preceding_max(
    df: DataFrame,
    key: str,
    order: Sequence[Column | str],
    segment: Column,
    value: Column,
    output: str,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add ``output``, the maximum non-null ``value`` over the key's preceding rows in ``order``.

    One window per key would send a skewed key through a single task. Skewed keys are instead split
    by ``segment``, a number that must be non-decreasing in ``order``. Each segment is scanned
    independently and then combined with the maximum of all preceding segments.

    Rows are counted to detect skewed keys, unless ``sizes`` provides each key's ``count``, as a
    total or as partial counts. Inaccurate sizes can unbalance tasks, but don't change the result.
    """
    sizing_df, weight_col = (df, None) if sizes is None else (sizes, "count")
    is_skewed = col("shards").isNotNull()
    segmented = df.join(
        find_skewed_keys(sizing_df, [key], ROWS_PER_SHARD, weight_col), key, "left"
    ).withColumn("segment", when(is_skewed, segment).otherwise(0))

    preceding_segments = _preceding_rows_window(
        Window.partitionBy(key).orderBy("segment")
    )
    segment_prefix_max = (
        segmented.filter(is_skewed)
        .groupBy(key, "segment")
        .agg(F.max(value).alias("carried"))
        .withColumn("carried", F.max("carried").over(preceding_segments))
    )

    preceding_rows = _preceding_rows_window(
        Window.partitionBy(key, "segment").orderBy(*order)
    )
    return (
        segmented.withColumn(output, F.max(value).over(preceding_rows))
        .join(segment_prefix_max, [key, "segment"], "left")
        .withColumn(output, greatest(output, "carried"))
        .drop("shards", "segment", "carried")
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _salt_skewed_keys(
    to_split: DataFrame,
    to_replicate: DataFrame,
    skewed_keys: DataFrame,
    keys: Sequence[str],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the skewed keys on one side of a join, and replicate the other side's rows per salt.

    The salt is a hash of the row rather than a random number, so task retries are deterministic.
    """
    num_shards = coalesce("shards", lit(1))
    row_salt = pmod(F.hash(*to_split.columns), num_shards)
    all_salts = explode(sequence(lit(0), num_shards - 1))
    return (
        to_split.join(skewed_keys, list(keys), "left")
        .withColumn(salt_col, row_salt)
        .drop("shards"),
        to_replicate.join(skewed_keys, list(keys), "left")
        .withColumn(salt_col, all_salts)
        .drop("shards"),
    )
