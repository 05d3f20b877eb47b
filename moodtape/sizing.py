"""Size-based query plan optimizations. None of them affects query results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

MAX_LOOKUP_BYTES = 64 * 2**20
SPREAD_BYTES_PER_CORE = 2**20
SMALL_INPUT_BYTES = 2**19
MAX_PUSHDOWN_KEYS = 200


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def broadcast_lookup(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table that grows only with time, such as runs or holidays.

    Its low key cardinality would skew a shuffle join. If the table is unexpectedly large, the join
    strategy is left to Spark.
    """
    return broadcast(df) if _estimate_size_bytes(df) <= MAX_LOOKUP_BYTES else df


def prune_unused_keys(df: DataFrame, used_keys: DataFrame, key: str) -> DataFrame:
    """Semi-join ``df`` with ``used_keys`` if they can be broadcast; otherwise return it unchanged.

    Catalyst pushes a broadcast semi-join below aggregates, so unused series are pruned at the scan.
    """
    used_keys = used_keys.select(key)
    return (
        df.join(broadcast(used_keys), key, "semi") if fits_broadcast(used_keys) else df
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key appears in ``keys_df``.

    A small key set is pushed down as an IN predicate, so a scan of a table sorted by that key can
    skip non-matching Parquet pages.
    """
    distinct_keys = keys_df.select(key).distinct()
    key_values = [
        row[0] for row in distinct_keys.limit(MAX_PUSHDOWN_KEYS + 1).collect()
    ]
    if len(key_values) > MAX_PUSHDOWN_KEYS:
        return df.join(distinct_keys, key, "semi").select(df.columns)
    return df.filter(col(key).isin(key_values))


def is_small(df: DataFrame) -> bool:
    """Return whether a scan is too small to saturate the cluster and cheaper than an extra job."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return _estimate_size_bytes(df) < num_cores * SPREAD_BYTES_PER_CORE


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan across all cores before CPU-intensive work such as parsing.

    Spark splits files by compressed size, so a few megabytes holding a full day of text would be
    parsed by a single task. Scans large enough to saturate the cluster are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    should_repartition = _estimate_size_bytes(df) > SMALL_INPUT_BYTES and is_small(df)
    return df.repartition(num_cores, key) if should_repartition else df


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
