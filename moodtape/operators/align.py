"""Pivoting long-format series into one wide row per board and day, and unpivoting wide rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct, when

from moodtape.operators.skew import fan_out_join
from moodtape.sizing import prune_unused_keys


class Leg(NamedTuple):
    """One input to a wide table: the series in a board's ``slot``, optionally from one ``source``."""

    slot: str
    source: str | None = None


def subscriptions(boards: DataFrame, slots: Sequence[str]) -> DataFrame:
    """Return ``board_id``, ``series_id`` and ``leg`` (index in ``slots``) for each non-null slot."""
    slot_cols = [
        boards[f"{slot}_id"].alias(str(index)) for index, slot in enumerate(slots)
    ]
    # Spark's size estimate counts the extra rows of an unpivot, but not those of an explode.
    long_df = boards.unpivot("board_id", slot_cols, "leg", "series_id").filter(
        "series_id IS NOT NULL"
    )
    return long_df.withColumn("leg", F.col("leg").cast("int"))


def affected_days(
    boards: DataFrame, slots: Sequence[str], changes: DataFrame
) -> DataFrame:
    """Return each ``board_id`` and ``date`` for which a series in one of ``slots`` has changed."""
    changed_days = changes.select("series_id", "date").distinct()
    board_changes = fan_out_join(
        changed_days, subscriptions(boards, slots), ["series_id"]
    )
    return board_changes.select("board_id", "date").distinct()


def align(
    boards: DataFrame,
    values: DataFrame,
    legs: Mapping[str, Leg],
    by: Sequence[str] = ("date",),
    how: Literal["outer", "inner"] = "outer",
) -> DataFrame:
    """Pivot to one row per board and ``by``, with one column per entry of ``legs``.

    ``values`` has one ``value`` per ``series_id`` and ``by``, and per ``source`` if the legs specify
    one. ``outer`` keeps days on which any leg has a row; ``inner`` requires a row for every leg.

    This takes one join and one shuffle of narrow rows, regardless of the number of legs. The result
    is partitioned by board, so windows over a board's days need no further shuffle.
    """
    leg, value = F.col("leg"), F.col("value")
    board_series = subscriptions(boards, [slot for slot, _ in legs.values()])
    join_keys = ["series_id"]
    if "source" in values.columns:
        join_keys.append("source")
        board_series = board_series.withColumn(
            "source", lit([source for _, source in legs.values()])[leg]
        )
    values = prune_unused_keys(
        values.select(*join_keys, *by, value), board_series, "series_id"
    )

    pivot_cols = [
        F.max(when(leg == index, value)).alias(name) for index, name in enumerate(legs)
    ]
    wide_df = (
        fan_out_join(values, board_series, join_keys)
        .repartition("board_id")
        .groupBy("board_id", *by)
        .agg(*pivot_cols, count(leg).alias("legs_present"))
    )
    if how == "inner":
        wide_df = wide_df.filter(F.col("legs_present") == len(legs))
    return wide_df.drop("legs_present")


def stack(
    df: DataFrame,
    id_cols: Sequence[str],
    label_col: str,
    groups: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Unpivot several columns at once into one row per column group, named in ``label_col``.

    Unlike ``unpivot``, this preserves the partitioning of ``df``.
    """
    structs = [
        struct(
            lit(label).alias(label_col),
            *(col.alias(name) for name, col in cols.items()),
        )
        for label, cols in groups.items()
    ]
    return df.select(*id_cols, inline(array(*structs)))
