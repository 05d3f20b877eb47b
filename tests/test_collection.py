"""Tests for the collection job: applying runs, resuming, and failure isolation."""

from __future__ import annotations

import csv
import random
from dataclasses import replace
from pathlib import Path

import pytest

from moodtape.execution import StepsFailedError
from moodtape.operators.runs import DAILY, FULL, compute_net_changes
from moodtape.plans import collection
from moodtape.plans.board_tables import COIN, STOCK, VOLATILITY
from moodtape.plans.collection import collect
from moodtape.sinks.commits import CommitLog
from moodtape.sources.tables import read_table
from tests.compare import rows
from tests.landing import day, epoch_millis

DAILY_RESULTS = {
    "stock": "stock_panel_daily",
    "coin": "coin_panel_daily",
    "volatility": "volatility_series_daily",
    "coin_premium": "coin_premium_snapshot",
    "gold_premium": "gold_premium_snapshot",
}


def apply_runs_sequentially(
    runs: list[tuple], fetched: list[tuple], overlap_days: int
) -> list[tuple]:
    """Apply the runs one at a time, as a pure Python reference implementation."""
    stored = {}
    for run_id, mode, run_day in runs:
        for board in {row[0] for row in fetched}:
            updates = {
                date: cell for *key, date, cell in fetched if key == [board, run_id]
            }
            if not updates or mode not in (FULL, DAILY):
                continue
            if mode == FULL or board not in stored:
                stored[board] = updates
            else:
                recent = (
                    date
                    for date in updates
                    if 0 <= (run_day - date).days <= overlap_days
                )
                stored[board] |= {date: updates[date] for date in recent}
    return [
        (board, *row)
        for board in sorted(stored)
        for row in sorted(stored[board].items())
    ]


@pytest.mark.parametrize("overlap_days", [0, 2])
def test_net_changes_match_applying_runs_sequentially(spark, overlap_days):
    rng = random.Random(overlap_days)
    modes = ["probe", DAILY, DAILY, FULL, DAILY, "probe", FULL, DAILY, DAILY, DAILY]
    runs = [(run_id, mode, day(rng.randint(1, 6))) for run_id, mode in enumerate(modes)]
    fetched = [
        (board, run_id, day(day_number), rng.choice([None, rng.random()]))
        for board in range(60)
        for run_id in rng.sample(range(len(runs)), rng.randint(1, 6))
        for day_number in rng.sample(range(1, 8), 4)
    ]
    changes = compute_net_changes(
        spark.createDataFrame(
            fetched, "board_id int, run_id int, date date, cell double"
        ),
        spark.createDataFrame(runs, "run_id int, run_mode string, run_day date"),
        overlap_days,
    )
    assert rows(changes.drop("is_rebuilt")) == apply_runs_sequentially(
        runs, fetched, overlap_days
    )


def test_daily_run_rewrites_only_its_month_partition(spark, landing, store_dir):
    board = landing.board(nasdaq_id=1, sp500_id=2)
    full = landing.run(FULL, 40)
    for day_number in (10, 39, 40):
        landing.bar(1, full, day_number, 1.0)
    collection.stock_panel_daily(spark, landing.land(), store_dir)
    january, february = CommitLog(spark, f"{store_dir}/stock").latest().folders

    daily = landing.run(DAILY, 40)
    for day_number in (10, 39, 40):
        landing.bar(2, daily, day_number, 2.0)
    assert rows(collection.stock_panel_daily(spark, landing.land(), store_dir)) == [
        (board, day(10), 1.0, None, None),
        (board, day(39), 1.0, None, None),
        (board, day(40), None, 2.0, None),
    ]
    partition_dirs = CommitLog(spark, f"{store_dir}/stock").latest().folders
    assert january in partition_dirs and february not in partition_dirs


def test_daily_run_with_overlap_updates_previous_day(spark, landing):
    board = landing.board(nasdaq_id=1)
    landing.bar(1, landing.run(DAILY, 1), 1, 1.0)
    landing.bar(1, landing.run(DAILY, 2), 1, 1.5)
    tables = [replace(STOCK, overlap_days=1)]
    stock = collect(spark, landing.land(), mode=DAILY, tables=tables, export=False)[
        "stock"
    ]
    assert rows(stock) == [(board, day(1), 1.5, None, None)]


def test_coin_snapshot_appends_to_history_and_failed_snapshot_is_ignored(
    spark, landing
):
    board = landing.board(local_coin_id=1, bitcoin_id=2, fx_id=3)
    full = landing.run(FULL, 3)
    candles = [
        {"candle_date_time_utc": f"{day(n)}T00:00:00", "trade_price": 2100}
        for n in (1, 2, 3)
    ]
    landing.payload("local_candle", 1, full, candles)
    landing.payload(
        "kline", 2, full, [[epoch_millis(n), 0, 0, 0, "2.00004", 0] for n in (1, 2, 3)]
    )
    landing.bar(3, full, 1, 1000.0)
    landing.bar(3, full, 2, None)
    for foreign_price in ("111166.014", "0"):
        daily = landing.run(DAILY, 9)
        landing.payload("local_ticker", 1, daily, [{"trade_price": 168_280_000}])
        landing.payload("foreign_ticker", 2, daily, {"price": foreign_price})
        landing.bar(3, daily, 5, 1417.004)
    assert rows(collection.coin_premium_snapshot(spark, landing.land())) == [
        (board, day(1), 2100.0, 2.0, 1000.0, 5.0),
        (board, day(2), 2100.0, 2.0, None, None),
        (board, day(9), 168_280_000.0, 111_166.01, 1417.0, 6.83),
    ]


def test_gold_premium_uses_price_per_gram_and_only_latest_futures_close(spark, landing):
    board = landing.board(local_gold_id=1, gold_id=2, fx_id=3)
    legs = (193_025.29, 4260.7998046875, 1417.0)
    full = landing.run(FULL, 1)
    close_payload = {"result": {"output": [{"end_pr": "193,025.29"}]}}
    landing.payload("gold_daily", 1, full, close_payload, request_date=day(1))
    landing.bar(2, full, 1, legs[1])
    rates = "".join(
        f"<tr><td>2024.1.1</td><td>{rate}</td></tr>" for rate in ("9", "1,417")
    )
    landing.payload("fx_table", 3, full, f'<table class="tbl_exchange">{rates}</table>')
    for day_number in (5, 6):
        daily = landing.run(DAILY, day_number)
        landing.payload(
            "gold_spot", 1, daily, '<p class="no_today"><i>19</i>3,025.29/1g</p>'
        )
        landing.bar(2, daily, 2, legs[1])
        landing.bar(3, daily, 5, legs[2])
    landing.bar(2, daily, 3, None)
    assert rows(collection.gold_premium_snapshot(spark, landing.land())) == [
        (board, day(1), *legs, -0.56),
        (board, day(5), *legs, -0.56),
    ]


def test_rebuild_preserves_boards_without_new_rows(spark, landing, store_dir):
    rebuilt = landing.board(vix_id=1)
    unchanged = landing.board(vix_id=2)
    initial_run = landing.run(FULL, 50)
    landing.bar(1, initial_run, 1, 10.0)
    landing.bar(2, initial_run, 1, 20.0)
    collection.volatility_series_full(spark, landing.land(), store_dir)

    landing.bar(1, landing.run(FULL, 51), 45, 2.675)
    landing.bar(2, initial_run, 1, 99.0)
    data_dir = landing.land()
    for _ in range(2):
        tables = collect(
            spark, data_dir, store_dir, tables=[VOLATILITY], after_run=initial_run
        )
        assert rows(tables["volatility"]) == [
            (rebuilt, day(45), 2.68),
            (unchanged, day(1), 20.0),
        ]


@pytest.mark.parametrize(
    ("broken", "failing", "surviving"),
    [("market_bars", "volatility", "coin"), ("raw_payloads", "coin", "volatility")],
)
def test_corrupt_source_fails_only_dependent_tables(
    spark, landing, store_dir, broken, failing, surviving
):
    landing.board(vix_id=1, bitcoin_id=2)
    run = landing.run(FULL, 5)
    landing.bar(1, run, 1, 10.0)
    landing.payload("market_chart", 2, run, {"prices": [[epoch_millis(1), 5]]})
    data_dir = landing.land()
    # Deliberately corrupted for the test.
    Path(data_dir, f"{broken}.parquet", "0.parquet").write_text("not a table")

    with pytest.raises(StepsFailedError) as exc_info:
        collect(spark, data_dir, store_dir, tables=[COIN, VOLATILITY])
    assert list(exc_info.value.errors) == [failing]
    assert CommitLog(spark, f"{store_dir}/{surviving}").latest().progress == run
    assert CommitLog(spark, f"{store_dir}/{failing}").latest().progress is None


def test_rejects_unknown_mode(spark, landing):
    with pytest.raises(ValueError, match="weekly"):
        collect(spark, landing.land(), mode="weekly")
