"""Deduplication: selecting one row, or one source, per key.

DataFrames are unordered, so "first" and "last" are always defined by explicit ordering columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by, struct


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the entire last row by ``order``, including its nulls.

    This is an aggregation, so each task shuffles at most one row per key regardless of duplicates.
    """
    return _keep(max_by, rows, keys, order)


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the entire first row by ``order``."""
    return _keep(min_by, rows, keys, order)


def select_preferred_source(
    rows: DataFrame, keys: Sequence[str], source_rank: Column
) -> DataFrame:
    """Return all rows from each key's preferred source, the one with the lowest ``source_rank``.

    Sources are never mixed: a fallback source does not fill individual days. The input must already
    have one row per source and day, so that the date range bounds each window partition.
    """
    best_rank = F.min(source_rank).over(Window.partitionBy(*keys))
    return (
        rows.withColumn("is_chosen", source_rank == best_rank)
        .filter("is_chosen")
        .drop("is_chosen")
    )


def _keep(
    agg_func: Callable[[Column | str, Column | str], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    grouped = rows.groupBy(*keys)
    if len(order) == 1:
        # Avoiding structs lets Spark use a hash aggregate for numeric rows, which needs no sort.
        return grouped.agg(
            *(agg_func(name, order[0]).alias(name) for name in value_cols)
        )
    selected_row = agg_func(struct(*value_cols), struct(*order))
    return grouped.agg(selected_row.alias("kept")).select(*keys, "kept.*")
