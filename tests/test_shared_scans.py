"""Tables collected together share source scans and match the same tables collected separately."""

from __future__ import annotations

import pytest

from moodtape.execution import StepsFailedError
from moodtape.operators.runs import DAILY, FULL
from moodtape.plans.board_tables import BOARD_TABLES, GOLD_PREMIUM, STOCK, VOLATILITY
from moodtape.plans.collection import collect
from moodtape.plans.takeover import collect_from_site_history
from moodtape.sinks.commits import CommitLog
from tests.compare import rows
from tests.landing import LandingWriter, day, epoch_millis
from tests.scale import as_if_large, rows_moved

UNTRACKED_BAR_COUNT = 5000


def land_untracked_bars(landing: LandingWriter, run: int) -> None:
    """Add enough untracked bars to infer the number of scans from the number of rows read."""
    for i in range(UNTRACKED_BAR_COUNT):
        landing.bar(100 + i % 10, run, 1, 1.0)


def test_collecting_all_tables_scans_bars_twice(spark, landing):
    board = landing.board(nasdaq_id=1, vix_id=2, gold_id=3, fx_id=4)
    for run, day_number in ((landing.run(FULL, 1), 1), (landing.run(DAILY, 2), 2)):
        for series in (1, 2, 3, 4):
            landing.bar(series, run, day_number, float(series))
    land_untracked_bars(landing, run)
    data_dir = landing.land()
    with as_if_large(spark), rows_moved(spark) as row_counts:
        tables = collect(spark, data_dir, mode=DAILY, export=False)
    assert rows(tables["volatility"]) == [(board, day(1), 2.0), (board, day(2), 2.0)]
    assert row_counts["read"] < 3 * UNTRACKED_BAR_COUNT


def test_shared_and_separate_scans_match_on_messy_rows(spark, landing, tmp_path):
    landing.board(
        nasdaq_id=1, sp500_id=1, vix_id=1, local_gold_id=2, gold_id=1, fx_id=1
    )
    landing.board(nasdaq_id=3, vix_id=3, local_gold_id=2, gold_id=3, fx_id=1)
    landing.board()
    full_run = landing.run(FULL, 1)
    daily_run = landing.run(DAILY, 2)
    gold_response = {"result": {"output": [{"end_pr": "7"}]}}
    landing.payload("gold_daily", 2, full_run, gold_response, request_date=day(1))
    rate_html = (
        '<table class="tbl_exchange"><tr><td>2024.1.1</td><td>3</td></tr></table>'
    )
    landing.payload("fx_table", 1, full_run, rate_html)
    landing.payload("gold_spot", 2, daily_run, '<p class="no_today">8</p>')
    landing.payload("fx_spot", 1, daily_run, None)
    for series, run, day_number in (
        (1, full_run, 1),
        (1, daily_run, 2),
        (3, daily_run, 2),
        (None, daily_run, 2),
    ):
        for _ in range(2):
            landing.bar(series, run, day_number, 2.0, bar_id=day_number)
    landing.bar(3, daily_run, 1, None)
    landing.bar(1, 99, 1, 9.0)
    data_dir = landing.land()
    tables = [STOCK, VOLATILITY, GOLD_PREMIUM]

    with as_if_large(spark):
        shared_results = collect(
            spark, data_dir, f"{tmp_path}/all", DAILY, tables, export=False
        )
    for table in tables:
        separate_results = collect(
            spark, data_dir, f"{tmp_path}/one", DAILY, [table], export=False
        )
        assert (
            rows(shared_results[table.name]) == rows(separate_results[table.name]) != []
        )
        logs = (
            CommitLog(spark, f"{tmp_path}/{store}/{table.name}")
            for store in ("all", "one")
        )
        assert next(logs).latest().notes == next(logs).latest().notes


def test_shared_scan_failure_affects_only_dependent_tables(spark, landing, store_dir):
    landing.board(vix_id=1)
    run = landing.run(DAILY, 1)
    data_dir = landing.land()
    # Deliberately corrupt the Parquet file so the bars scan fails.
    (landing.folder / "market_bars.parquet" / "0.parquet").write_text("not a table")
    with pytest.raises(StepsFailedError) as exc_info:
        collect(spark, data_dir, store_dir, DAILY, export=False)
    assert list(exc_info.value.errors) == [
        table.name for table in BOARD_TABLES if table.reads_bars
    ]
    assert CommitLog(spark, f"{store_dir}/coin").latest().progress == run


def test_migration_scans_files_once_and_bars_twice(spark, landing, store_dir):
    series_ids = {
        "nasdaq_id": 1,
        "vix_id": 2,
        "local_gold_id": 3,
        "gold_id": 4,
        "fx_id": 5,
    }
    seeded_board = landing.board(**series_ids)
    new_board = landing.board(**series_ids)
    for name in ("stock.csv", "vix_index.csv", "gold.csv"):
        landing.file(seeded_board, "site", name, "date\n2023-12-31")
    for _ in range(UNTRACKED_BAR_COUNT):
        landing.file(seeded_board, "site", "notes.csv", "")
    run = landing.run(DAILY, 20)
    landing.payload("gold_spot", 3, run, '<p class="no_today">8</p>')
    for series in (1, 2, 4, 5):
        landing.bar(series, run, 1, 1.0)
        landing.bar(series, run, 20, 2.0)
    land_untracked_bars(landing, run)
    data_dir = landing.land()

    with as_if_large(spark), rows_moved(spark) as row_counts:
        cells = collect_from_site_history(spark, data_dir, store_dir)
    assert row_counts["read"] < 4 * UNTRACKED_BAR_COUNT
    selected_cells = cells.filter(
        "column_name IN ('nasdaq', 'close_price', 'local_price')"
    )
    assert rows(selected_cells.dropna().select("board_id", "table_name", "date")) == [
        *(
            (seeded_board, name, day(20))
            for name in ("gold_premium", "stock", "volatility")
        ),
        (new_board, "gold_premium", day(20)),
        *(
            (new_board, name, day(day_number))
            for name in ("stock", "volatility")
            for day_number in (1, 20)
        ),
    ]

    with rows_moved(spark) as row_counts:
        collect_from_site_history(spark, data_dir, store_dir)
    assert row_counts["read"] < 2 * UNTRACKED_BAR_COUNT


def test_migration_handles_nulls_empty_file_names_and_shared_files(spark, landing):
    series_ids = {"sentiment_id": 1, "local_coin_id": 2, "bitcoin_id": 3, "fx_id": 4}
    seeded_board = landing.board(**series_ids)
    new_board = landing.board(**series_ids)
    landing.board(board_id=None, **series_ids)
    for _ in range(2):
        landing.file(
            seeded_board, "site", "", "date,sentiment,local_price\n2023-12-31,5,6"
        )
    landing.file(new_board, "site", "", None)
    landing.file(None, "site", "", "date,sentiment\n2023-12-31,7")
    run = landing.run(DAILY, 2)
    scores = [{"x": epoch_millis(day_number), "y": day_number} for day_number in (1, 2)]
    landing.payload(
        "stock_sentiment", 1, run, {"sentiment_historical": {"data": scores}}
    )
    landing.payload("local_ticker", 2, run, [{"trade_price": 9}])
    landing.payload("foreign_ticker", 3, run, {"price": 3})
    landing.bar(4, run, 2, 3.0)

    file_names = {"stock": "", "coin_premium": ""}
    cells = collect_from_site_history(spark, landing.land(), file_names=file_names)
    selected_cells = cells.filter("column_name IN ('sentiment', 'local_price')").drop(
        "column_name"
    )
    assert rows(selected_cells) == [
        (seeded_board, "coin_premium", day(0), 6.0),
        (seeded_board, "coin_premium", day(2), 9.0),
        (seeded_board, "stock", day(0), 5.0),
        (seeded_board, "stock", day(2), 2.0),
        (new_board, "coin_premium", day(2), 9.0),
        (new_board, "stock", day(1), 1.0),
        (new_board, "stock", day(2), 2.0),
    ]
