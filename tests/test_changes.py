"""Tests for the change feed, which records row-level changes for each collection run."""

from __future__ import annotations

import random

import pytest
from moodtape.operators.runs import (
    DAILY,
    FULL,
    compute_row_changes,
    select_rows_to_write,
)
from moodtape.plans.changes import collection_change_feed
from tests.compare import rows
from tests.landing import day
from tests.test_collection import apply_runs_sequentially


def test_row_changes_match_diffs_of_consecutive_snapshots(spark):
    rng = random.Random(1)
    modes = [DAILY, DAILY, FULL, DAILY, "probe", FULL, DAILY, FULL, DAILY]
    runs = [(run_id, mode, day(rng.randint(1, 6))) for run_id, mode in enumerate(modes)]
    fetched = [
        (board, run_id, day(day_number), rng.choice([None, 1.0, 2.0]))
        for board in range(60)
        for run_id in rng.sample(range(len(runs)), rng.randint(1, 7))
        for day_number in rng.sample(range(1, 8), 4)
    ]
    replays = (
        apply_runs_sequentially(runs[:n_runs], fetched, 1)
        for n_runs in range(len(runs) + 1)
    )
    snapshots = [{row[:2]: row[2] for row in stored} for stored in replays]
    expected = [
        (
            *key,
            run_id,
            "added" if key not in old else "removed" if key not in new else "revised",
        )
        for run_id, (old, new) in enumerate(zip(snapshots, snapshots[1:]))
        for key in old | new
        if old.get(key, "absent") != new.get(key, "absent")
    ]
    written = select_rows_to_write(
        spark.createDataFrame(
            fetched, "board_id int, run_id int, date date, cell double"
        ),
        spark.createDataFrame(runs, "run_id int, run_mode string, run_day date"),
        overlap_days=1,
    )
    changes = compute_row_changes(written, ["cell"], None)
    assert rows(changes.select("board_id", "date", "run_id", "change_type")) == sorted(
        expected
    )


def test_each_change_type_lists_changed_columns(spark, landing):
    board = landing.board(nasdaq_id=1, sp500_id=2)
    initial_run = landing.run(FULL, 2)
    landing.bar(1, initial_run, 1, None)
    landing.bar(1, initial_run, 2, 1.0)
    landing.bar(1, landing.run(DAILY, 2), 2, 1.0)
    overwrite_run = landing.run(DAILY, 2)
    landing.bar(2, overwrite_run, 2, 5.0)
    rebuild_run = landing.run(FULL, 3)
    landing.bar(1, rebuild_run, 1, None)
    assert rows(collection_change_feed(spark, landing.land())) == [
        (initial_run, board, "stock", day(1), "added", "", 0),
        (initial_run, board, "stock", day(2), "added", "nasdaq", 0),
        (overwrite_run, board, "stock", day(2), "revised", "nasdaq,sp500", 1),
        (rebuild_run, board, "stock", day(2), "removed", "sp500", 1),
    ]
