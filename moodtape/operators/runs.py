"""Collection runs and the changes that a sequence of runs applies to a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    collect_set,
    concat_ws,
    date_sub,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from moodtape.functions.dates import utc_day
from moodtape.operators.dedupe import keep_last
from moodtape.sizing import broadcast_lookup

FULL = "full"
DAILY = "daily"
ADDED = "added"
REVISED = "revised"
REMOVED = "removed"


def get_run_days(collection_runs: DataFrame) -> DataFrame:
    """Return a lookup table of ``run_id``, ``run_mode`` and ``run_day`` (the UTC start date)."""
    run_day = utc_day(F.col("started_at")).alias("run_day")
    return broadcast_lookup(collection_runs.select("run_id", "run_mode", run_day))


def get_latest_run_start(collection_runs: DataFrame) -> Column:
    """Return the latest run's start time, which reports use instead of the system clock."""
    return collection_runs.select(F.max("started_at")).scalar()


def is_recent(overlap_days: int) -> Column:
    """Return whether a row's ``date`` is its ``run_day`` or up to ``overlap_days`` before it."""
    return F.col("date").between(date_sub("run_day", overlap_days), F.col("run_day"))


def select_rows_to_write(
    fetched: DataFrame,
    runs: DataFrame,
    overlap_days: int = 0,
    stored_boards: DataFrame | None = None,
) -> DataFrame:
    """Select the fetched rows that each run writes, one per ``board_id``, ``run_id`` and ``date``.

    For each board:

    * a run without rows changes nothing;
    * a full run overwrites all earlier rows, and is flagged by ``is_full``;
    * a daily run writes all it fetched if neither an earlier run nor ``stored_boards`` has rows
      for the board;
    * otherwise it upserts whole rows for its run day and the preceding ``overlap_days``.
    """
    df = fetched.join(runs.filter(F.col("run_mode").isin(FULL, DAILY)), "run_id")
    is_first = F.col("run_id") == F.min("run_id").over(Window.partitionBy("board_id"))
    if stored_boards is not None:
        stored = (
            stored_boards.select("board_id")
            .distinct()
            .withColumn("has_rows", lit(True))
        )
        df = df.join(stored, "board_id", "left")
        is_first &= F.col("has_rows").isNull()
    df = df.withColumns({"is_full": F.col("run_mode") == FULL, "is_first": is_first})
    rows_to_write = df.filter(
        F.col("is_full") | F.col("is_first") | is_recent(overlap_days)
    )
    return rows_to_write.select(*fetched.columns, "is_full")


def compute_net_changes(
    fetched: DataFrame,
    runs: DataFrame,
    overlap_days: int = 0,
    stored_boards: DataFrame | None = None,
) -> DataFrame:
    """Return the ``select_rows_to_write`` rows left after applying ``runs`` in ``run_id`` order.

    This lets any number of runs be applied in a single pass. ``is_rebuilt`` flags the boards whose
    stored rows were overwritten by a full run.
    """
    run_id = F.col("run_id")
    rebuilt_by = F.col("rebuilt_by")
    last_full_run = F.max(when(F.col("is_full"), run_id)).over(
        Window.partitionBy("board_id")
    )
    retained = (
        select_rows_to_write(fetched, runs, overlap_days, stored_boards)
        .withColumn("rebuilt_by", last_full_run)
        .filter(rebuilt_by.isNull() | (run_id >= rebuilt_by))
        .select(*fetched.columns, rebuilt_by.isNotNull().alias("is_rebuilt"))
    )
    return keep_last(retained, ["board_id", "date"], ["run_id"]).drop("run_id")


def compute_row_changes(
    written: DataFrame, value_cols: Sequence[str], stored: DataFrame | None
) -> DataFrame:
    """Diff every run's ``select_rows_to_write`` output against the prior state, in a single pass.

    Each change has the row's new values, its ``change_type``, the names of its ``changed_columns``
    and ``erased_cells``, the number of values that became null. An absent row counts as all nulls.
    """
    run_id = F.col("run_id")
    row = struct(*value_cols).alias("row")
    timeline = written.select("board_id", "date", row, run_id, "is_full")
    if stored is not None:
        baseline = stored.select("board_id", "date", row)
        timeline = timeline.unionByName(baseline, allowMissingColumns=True)

    # A row is valid until its date is overwritten or its board's next full run deletes it.
    full_runs = collect_set(when(F.col("is_full"), run_id)).over(
        Window.partitionBy("board_id")
    )
    next_full_run = array_min(
        F.filter("full_runs", lambda x: run_id.isNull() | (x > run_id))
    )
    run_window = Window.partitionBy("board_id", "date").orderBy(
        run_id.asc_nulls_first()
    )
    is_overwritten_first = (
        lead(run_id).over(run_window) <= F.col("swept_by")
    ).eqNullSafe(True)
    retained_row = when(F.col("removed_by").isNull(), F.col("row"))

    def build_transition(run: Column, old: Column, new: Column) -> Column:
        return struct(run.alias("run_id"), old.alias("old"), new.alias("new"))

    transitions = array(
        build_transition(run_id, F.col("before"), F.col("row")),
        build_transition(F.col("removed_by"), F.col("row"), lit(None)),
    )
    old, new = F.col("old"), F.col("new")
    changed_cols = (when(~old[col].eqNullSafe(new[col]), col) for col in value_cols)
    nulled_flags = (
        (old[col].isNotNull() & new[col].isNull()).cast("int") for col in value_cols
    )
    return (
        timeline.withColumn("full_runs", full_runs)
        .withColumn("swept_by", next_full_run)
        .withColumn("removed_by", when(~is_overwritten_first, F.col("swept_by")))
        .withColumn("before", lag(retained_row).over(run_window))
        .select("board_id", "date", inline(transitions))
        .filter(run_id.isNotNull() & ~old.eqNullSafe(new))
        .select(
            "board_id",
            "date",
            "new.*",
            run_id,
            when(old.isNull(), ADDED)
            .when(new.isNull(), REMOVED)
            .otherwise(REVISED)
            .alias("change_type"),
            concat_ws(",", *changed_cols).alias("changed_columns"),
            sum(nulled_flags).alias("erased_cells"),
        )
    )
