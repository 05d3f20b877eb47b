"""Deterministic, bounded samples for model fitting, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def sample_by_hash(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Return up to ``size`` rows with the smallest key hashes.

    A plain limit would collect ``size`` rows from every partition into a single task. To avoid
    that, count the rows first and pre-filter by hash to about twice the requested size.
    """
    key_hash = xxhash64(*keys)
    threshold = min(2**64 * (2 * size + 100) // max(df.count(), 1), 2**64 - 1)
    return df.filter(key_hash <= threshold - 2**63).orderBy(key_hash).limit(size)
