"""Check migration from a legacy collector's files and export back to files."""

from __future__ import annotations

import hashlib
from pathlib import Path

import pytest

from moodtape.execution import StepsFailedError
from moodtape.operators.runs import DAILY, FULL
from moodtape.plans import collection, dashboard, site
from moodtape.plans.takeover import collect_from_site_history
from moodtape.sinks.file_tree import write_file_tree
from moodtape.sources.csv_text import read_csv_tree
from moodtape.sources.feeds import JsonPaths
from moodtape.sources.tables import read_table
from tests.compare import rows
from tests.landing import day, epoch_millis


def test_files_are_read_by_name_and_daily_runs_overwrite_only_run_date(spark, landing):
    board = landing.board(nasdaq_id=1, vix_id=2)
    landing.file(board, "site", "stock.csv", "date,nasdaq\n2023-05-05,9")
    stock_csv = (
        "sentiment,date,memo\n1,2024-01-01\n45.5,2024-01-01,x\n50,2024-01-02\n7,total"
    )
    landing.file(board, "site", "stock.csv", stock_csv)
    landing.file(
        board, "site", "coin.csv", "date,bitcoin,btc,eth,ethereum\n2024-01-01,1,2,3,n/a"
    )
    landing.file(board, "site", "gold.csv", "")
    landing.file(board, "data", "vix_index.csv", "date,close_price\n2024-01-01,3")
    landing.file(99, "site", "stock.csv", stock_csv)
    landing.bar(1, landing.run(FULL, 1), 1, 99.0)
    daily_run = landing.run(DAILY, 2)
    for series, day_number in ((1, 1), (1, 2), (2, -30)):
        landing.bar(series, daily_run, day_number, 5.0)

    cells = collect_from_site_history(spark, landing.land())
    assert cells.count() == 2 * 3 + 5 + 1
    assert rows(cells.dropna()) == [
        (board, "coin", day(1), "bitcoin", 2.0),
        (board, "stock", day(1), "sentiment", 45.5),
        (board, "stock", day(2), "nasdaq", 5.0),
        (board, "volatility", day(-30), "close_price", 5.0),
    ]


def test_legacy_snapshots_round_trip_through_migration_and_publishing(
    spark, landing, store_dir, tmp_path
):
    migration_options = {
        "file_names": {"gold_premium": "old_gold.csv"},
        "spellings": {
            "gold_premium": {"local_price": ["per_gram"]},
            "stock": {"sentiment": ["mood"]},
        },
        "field_paths": {"stock_sentiment": JsonPaths("$.history", "$.at", "$.mood")},
    }
    board = landing.board(sentiment_id=1)
    snapshot = "date,per_gram,premium_percent\n2023-10-16,193,-0.56"
    landing.file(board, "site", "old_gold.csv", snapshot)
    landing.file(
        board, "site", "stock.csv", "date,mood\n2024-01-01,10.5\n2024-01-02,11"
    )
    landing.file(board, "site", "coin.csv", "date,sentiment_value\n2024-01-01,30")
    response = {"history": [{"at": epoch_millis(2), "mood": 80}]}
    landing.payload("stock_sentiment", 1, landing.run(DAILY, 2), response)
    data_dir = landing.land()
    collect_from_site_history(spark, data_dir, store_dir, **migration_options)
    paths_before = sorted(Path(store_dir).rglob("*"))
    collect_from_site_history(spark, data_dir, store_dir, **migration_options)
    assert sorted(Path(store_dir).rglob("*")) == paths_before

    write_file_tree(
        site.site_publish(spark, data_dir, store_dir), str(tmp_path / "tree")
    )
    site_dir = tmp_path / "tree" / str(board) / "site"
    assert (site_dir / "gold.csv").read_text().endswith("\n2023-10-16,193.0,,,-0.56\n")
    assert (
        (site_dir / "stock.csv")
        .read_text()
        .endswith("\n2024-01-01,,,10.5\n2024-01-02,,,80.0\n")
    )
    files = read_csv_tree(spark, str(tmp_path / "tree"))
    cards = dashboard.build_cards(read_table(spark, data_dir, "boards"), files)
    assert rows(cards.select("market", "score", "label")) == [
        ("crypto", 30, "Fear"),
        ("stock", 80, "Extreme Greed"),
    ]


def test_seeding_fails_for_already_collected_table(spark, landing, store_dir):
    landing.board(vix_id=1)
    landing.bar(1, landing.run(DAILY, 1), 1, 1.0)
    data_dir = landing.land()
    collection.volatility_series_daily(spark, data_dir, store_dir)
    with pytest.raises(StepsFailedError, match="without seeding"):
        collect_from_site_history(spark, data_dir, store_dir)


def test_export_preserves_bytes_and_rejects_unsafe_paths(spark, landing, tmp_path):
    text = " date ,é\r\n\n1"
    store_dir = str(tmp_path / "a store")
    older_id = landing.file(7, "site", "a.csv.gz", "old")
    newer_id = landing.file(7, "site", "a.csv.gz", text)
    empty_id = landing.file(7, "site", "A.csv.gz", "")
    unsafe_paths = [
        ("..", "a"),
        ("site", "a/b"),
        ("site", "a\n"),
        ("", "a"),
        ("site", "a" * 101),
    ]
    rejected_ids = [landing.file(7, folder, name, "x") for folder, name in unsafe_paths]
    data_dir = landing.land()
    for _ in range(2):
        assert rows(site.csv_tree_export(spark, data_dir, store_dir)) == [
            (older_id, "superseded", None, None, None),
            (
                newer_id,
                "written",
                "7/site/a.csv.gz",
                13,
                hashlib.sha256(text.encode()).hexdigest(),
            ),
            (empty_id, "written", "7/site/A.csv.gz", 0, hashlib.sha256().hexdigest()),
            *((file_id, "refused", None, None, None) for file_id in rejected_ids),
        ]
    exported_files = {
        path.name: path.read_bytes()
        for path in Path(store_dir).rglob("*")
        if path.is_file()
    }
    assert exported_files == {"a.csv.gz": text.encode(), "A.csv.gz": b""}
