"""Incremental loading of runs into a stored table, with reprocessing for late-arriving data.

A pass applies a range of runs in one commit and records their input row count and the table's
previous folders. If the next pass finds more rows for those runs, it rolls back to those folders
and reapplies the runs. The result is the same as if every run had been complete when first read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtape.plans.board_tables import BoardTable
from moodtape.plans.landed import LandedRuns
from moodtape.sinks.commits import RETAINED_FOLDERS_KEY
from moodtape.sinks.table import StoredTable

# Takes the runs to commit and the boards already in the table, and returns the rows written.
ApplyRunsFn = Callable[[LandedRuns, DataFrame | None], DataFrame]


def apply_new_runs(
    table: BoardTable, target: StoredTable, landed: LandedRuns, apply: ApplyRunsFn
) -> None:
    """Update ``target`` through the latest landed run. This is a no-op without new input."""

    def count_input_rows(after: int | None, through: int) -> int:
        input_counts = table.inputs(replace(landed, after=after, through=through))
        return input_counts.agg(F.sum("count")).collect()[0][0] or 0

    def run_pass(after: int | None, through: int) -> None:
        pass_metadata = {
            "after": after,
            "through": through,
            "input_rows": count_input_rows(after, through),
        }
        target.notes |= {
            "last_pass": pass_metadata,
            RETAINED_FOLDERS_KEY: target.folders,
        }
        _apply_with_stored_boards(
            target, replace(landed, after=after, through=through), apply
        )

    latest_run_id = landed.last_run_id()
    last_pass = target.notes.get("last_pass")
    if latest_run_id is None or (last_pass and latest_run_id < last_pass["through"]):
        return
    if not last_pass:
        run_pass(None, latest_run_id)
    elif (
        count_input_rows(last_pass["after"], last_pass["through"])
        != last_pass["input_rows"]
    ):
        target.go_back(target.notes[RETAINED_FOLDERS_KEY])
        # Apply the latest run in its own pass so the next rollback only reprocesses that run.
        end_run_ids = replace(landed, after=last_pass["after"]).run_ids()[-2:]
        for after, through in zip([last_pass["after"], *end_run_ids], end_run_ids):
            run_pass(after, through)
    elif latest_run_id > last_pass["through"]:
        run_pass(last_pass["through"], latest_run_id)


def reset_run_progress(target: StoredTable) -> None:
    """Mark all runs as unprocessed on the next write. Required after a rebuild."""
    target.notes |= {"last_pass": None, RETAINED_FOLDERS_KEY: []}


def _apply_with_stored_boards(
    target: StoredTable, landed: LandedRuns, apply: ApplyRunsFn
) -> None:
    """Apply the runs using a small board index, scanning the table only if the index is stale."""
    if target.is_empty:
        apply(landed, None)
        return
    path = f"{target.path}/boards"
    board_index = StoredTable(
        target.spark, path, "board_id bigint", ["board_id"], period=None
    )
    source = board_index if board_index.progress == target.content_id else target
    boards = source.read().select("board_id")
    written_rows = apply(landed, boards)
    board_index.rewrite(
        boards.union(written_rows.select("board_id")).distinct(),
        progress=target.content_id,
    )
