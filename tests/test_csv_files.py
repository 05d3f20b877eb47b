"""Tests for parsing, merging and updating board CSV files. Malformed inputs are synthetic."""

from __future__ import annotations

import pytest

from moodtape.plans import coin_files, consolidation, dashboard
from moodtape.sinks.commits import CommitLog
from moodtape.sinks.file_store import FileStore
from moodtape.sources.tables import read_table
from tests.compare import rows, stored_rows
from tests.landing import LandingWriter, day, epoch_millis
from tests.scale import JobStopped, stop_before_commit


def read_stored_file_texts(spark, store_dir: str) -> dict[int, str]:
    files_df = FileStore(spark, f"{store_dir}/coin_files").read()
    return dict(rows(files_df.select("board_id", "file_text")))


def test_csv_scan_maps_cells_by_header_and_preserves_line_numbers(spark, landing):
    file_id = landing.file(
        1, "data", "a.csv", "\n x ,date,x\r\n1,d1\n \t\n2,,2\n3, d3 ,\t4,5\n"
    )
    landing.file(1, "data", "b.csv", "Date,x\nd1,1")
    assert rows(consolidation.lenient_csv_scan(spark, landing.land())) == [
        (file_id, 1, "date", "d1"),
        (file_id, 1, "x", None),
        (file_id, 3, "date", "d3"),
        (file_id, 3, "x", "4"),
    ]


def test_consolidation_skips_and_reports_missing_files(spark, landing, store_dir):
    csv_with_empty_last_price = (
        "close_price,date\n1,2024-01-01\n2,2024-01-02\n,2024-01-02"
    )
    landing.file(1, "data", "nasdaq_index.csv", csv_with_empty_last_price)
    landing.file(
        1, "data", "stock_sentiment.csv", "date,sentiment_value\n2024-01-03,45.2"
    )
    landing.file(1, "backup", "sp500_index.csv", "date,close_price\n2024-01-01,7")
    assert rows(consolidation.consolidate_stocks(spark, landing.land(), store_dir)) == [
        (1, day(1), 1.0, None, None),
        (1, day(2), None, None, None),
        (1, day(3), None, None, 45.2),
    ]
    missing_files = stored_rows(spark, f"{store_dir}/absent/consolidated_stock")
    assert missing_files == [(1, "data", "sp500_index.csv")]


def test_csv_history_import_is_idempotent(spark, landing, store_dir):
    csv_with_column_aliases = "date,btc,bitcoin\n2024-01-01,1,2\n2024-01-02,,x"
    published_file_id = landing.file(1, "site", "coin.csv", csv_with_column_aliases)
    working_file_id = landing.file(
        1, "data", "btc_price.csv", "date,price\n2024-01-01,3\n2024-01-02,4"
    )
    data_dir = landing.land()
    for _ in range(2):
        assert rows(consolidation.csv_history_import(spark, data_dir, store_dir)) == [
            (1, "bitcoin", day(1), 2.0, published_file_id),
            (1, "bitcoin", day(2), 4.0, working_file_id),
        ]


def test_migration_recovers_from_failure_and_rewrites_only_legacy_files_once(
    spark, landing, store_dir
):
    legacy_csv = "btc,price_btc_price,date,memo\n1,2.50,d1,note\n"
    current_csv = "date , btc,memo\r\nd1,3\r\n"
    landing.file(1, "site", "coin.csv", legacy_csv)
    landing.file(2, "site", "coin.csv", current_csv)
    landing.file(3, "data", "coin.csv", legacy_csv)
    data_dir = landing.land()

    with stop_before_commit("store/coin_files", 2), pytest.raises(JobStopped):
        coin_files.migrate_coin_schema(spark, data_dir, store_dir)
    assert read_stored_file_texts(spark, store_dir) == {1: legacy_csv, 2: current_csv}

    for _ in range(2):
        assert rows(coin_files.migrate_coin_schema(spark, data_dir, store_dir)) == [
            (1, 0, "date,btc", True),
            (1, 1, "d1,2.50", True),
            (2, 0, "date,btc,memo", False),
            (2, 1, "d1,3,", False),
        ]
        assert CommitLog(spark, f"{store_dir}/coin_files").latest().number == 2
    assert read_stored_file_texts(spark, store_dir) == {
        1: "date,btc\nd1,2.50\n",
        2: current_csv,
    }
    assert len(stored_rows(spark, f"{store_dir}/coin_files")) == 3
    assert stored_rows(spark, f"{store_dir}/absent/coin_files") == [
        (3, "site", "coin.csv")
    ]


def test_duplicate_filenames_are_all_migrated_and_consolidation_uses_latest(
    spark, landing
):
    for price in (1, 2):
        landing.file(1, "site", "coin.csv", f"date,price_btc_price\nd,{price}")
        landing.file(
            1, "data", "sp500_index.csv", f"date,close_price\n2024-01-01,{price}"
        )
    data_dir = landing.land()
    migrated_df = coin_files.migrate_coin_schema(spark, data_dir).filter("line_no = 1")
    assert rows(migrated_df.select("line_text")) == [("d,1",), ("d,2",)]
    assert rows(consolidation.consolidate_stocks(spark, data_dir).select("sp500")) == [
        (2.0,)
    ]


def test_migration_preserves_lines_emptied_by_column_drop(spark, landing):
    landing.file(
        1, "site", "coin.csv", "classification,date,classification\na,,b\nc,d2,d"
    )
    landing.file(2, "site", "coin.csv", "classification\na")
    assert rows(coin_files.drop_coin_classification(spark, landing.land())) == [
        (1, 0, "date", True),
        (1, 1, "", True),
        (1, 2, "d2", True),
        (2, 0, "", True),
        (2, 1, "", True),
    ]


def test_file_upsert_sorts_by_date_and_appends_new_columns(spark, landing, store_dir):
    board_id = landing.board(bitcoin_id=7)
    unsorted_csv = "btc,date\n3,2024-01-03\n2,2024-01-02\n0,total\n1,2024-01-01"
    landing.file(board_id, "site", "coin.csv", unsorted_csv)
    prices = [[epoch_millis(1), 9], [epoch_millis(2), 1.6828e8]]
    landing.payload("market_chart", 7, landing.run("daily", 2), {"prices": prices})
    data_dir = landing.land()
    for _ in range(2):
        coin_files.coin_file_upsert(spark, data_dir, store_dir)
        assert read_stored_file_texts(spark, store_dir)[board_id].splitlines() == [
            "btc,date,crypto_sentiment,bitcoin,ethereum,solana,ripple",
            "1,2024-01-01,,,,,",
            ",2024-01-02,,168280000.0,,,",
            "3,2024-01-03,,,,,",
        ]
        assert CommitLog(spark, f"{store_dir}/coin_files").latest().number == 2


def test_card_uses_last_valid_line_instead_of_latest_date(spark, landing):
    board_id = landing.board()
    csv_text = "date,sentiment\n2024-05-05,80\nlast week,44.9\n,1\nd,n/a"
    landing.file(board_id, "site", "stock.csv", csv_text)
    data_dir = landing.land()
    assert rows(dashboard.sentiment_cards(spark, data_dir)) == [
        (board_id, "crypto", None, None, "No data", None),
        (board_id, "stock", 44, "last week", "Fear", "#ea580c"),
    ]
    tables = (read_table(spark, data_dir, name) for name in ("boards", "csv_files"))
    assert rows(dashboard.build_cards(*tables, korean=True).select("label")) == [
        ("공포",),
        ("데이터 없음",),
    ]


def test_charts_respect_board_period_and_hidden_series(spark, landing):
    landing.run("daily", 100)
    csv_text = f"date,bitcoin,ripple\n{day(10)},1,1\n{day(11)},1234.5 est,-0.00004\n{day(101)},-2,x\n"
    default_board_id = landing.board()
    all_time_board_id = landing.board(
        chart_period="all", hidden_series=[None, "ripple"]
    )
    for board_id in (default_board_id, all_time_board_id):
        landing.file(board_id, "site", "coin.csv", csv_text)
    assert rows(dashboard.tooltip_labels(spark, landing.land()).drop("date_text")) == [
        (default_board_id, "bitcoin", 2, "$1,234.50"),
        (default_board_id, "ripple", 2, "$0.0000"),
        (all_time_board_id, "bitcoin", 1, "$1.00"),
        (all_time_board_id, "bitcoin", 2, "$1,234.50"),
        (all_time_board_id, "bitcoin", 3, "$-2.00"),
    ]


def test_migration_picks_up_changed_landing_file(spark, tmp_path, store_dir):
    def run_migration(dir_name: str, csv_text: str) -> list[str]:
        landing = LandingWriter(tmp_path / dir_name)
        landing.file(1, "site", "coin.csv", csv_text)
        lines_df = coin_files.migrate_coin_schema(spark, landing.land(), store_dir)
        return [row[2] for row in rows(lines_df)]

    assert run_migration("first", "date,price_btc_price\nd1,1") == ["date,btc", "d1,1"]
    assert run_migration("grown", "date,price_btc_price\nd1,1\nd2,2") == [
        "date,btc",
        "d1,1",
        "d2,2",
    ]
    assert run_migration("restored", "date,price_btc_price\nd1,1") == [
        "date,btc",
        "d1,1",
    ]
