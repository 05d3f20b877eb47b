"""Incremental loads into an existing store match a fresh load and read only the data they need."""

from __future__ import annotations

from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error, to_json, when

from moodtape.operators.runs import DAILY, FULL
from moodtape.plans import collection, site
from moodtape.plans.board_tables import COIN
from moodtape.plans.collection import collect
from moodtape.sinks.commits import CommitLog
from moodtape.sources.feeds import FEEDS
from tests.compare import rows
from tests.landing import day, epoch_millis
from tests.scale import as_if_large, rows_moved


def test_board_missing_from_full_run_includes_earlier_daily_runs(
    spark, landing, store_dir
):
    missed_board = landing.board(vix_id=1)
    rebuilt_board = landing.board(vix_id=2)
    first_run = landing.run(DAILY, 2)
    landing.bar(1, first_run, 1, 1.0)
    landing.bar(1, first_run, 2, 2.0)
    landing.bar(2, landing.run(FULL, 3), 3, 9.0)
    landing.bar(1, landing.run(DAILY, 20), 20, 3.0)
    data_dir = landing.land()
    collection.volatility_series_full(spark, data_dir, store_dir)
    assert rows(collection.volatility_series_daily(spark, data_dir, store_dir)) == [
        (missed_board, day(1), 1.0),
        (missed_board, day(2), 2.0),
        (missed_board, day(20), 3.0),
        (rebuilt_board, day(3), 9.0),
    ]


def test_late_primary_payload_in_first_run_retracts_fallback_rows(
    spark, landing, store_dir
):
    coin = landing.series("coin", symbol="A")
    board = landing.board(bitcoin_id=coin)
    run = landing.run(DAILY, 3)
    landing.payload(
        "market_chart",
        coin,
        run,
        {"prices": [[epoch_millis(1), 5], [epoch_millis(3), 5]]},
    )
    assert len(rows(collection.coin_panel_daily(spark, landing.land(), store_dir))) == 2
    landing.payload("kline", coin, run, [[epoch_millis(2), 0, 0, 0, 6, 0]])
    result = collection.coin_panel_daily(spark, landing.land(), store_dir)
    assert rows(result) == [(board, day(2), None, 6.0, None, None, None)]


def test_superseded_folders_exclude_previous_load(spark, landing, store_dir):
    landing.board(vix_id=1)
    log = CommitLog(spark, f"{store_dir}/volatility")
    folders = []
    for day_number in (1, 2, 3):
        landing.bar(1, landing.run(DAILY, day_number), day_number, 1.0)
        collection.volatility_series_daily(spark, landing.land(), store_dir)
        folders += log.latest().folders
    assert log.superseded() == [str(Path(log.path, folders[0]).parent)]


@pytest.mark.parametrize("mode", [FULL, DAILY])
def test_superseded_runs_and_unused_fallbacks_are_not_decoded(spark, landing, mode):
    refreshed_coin, stale_coin = (
        landing.series("coin", symbol=symbol) for symbol in "AB"
    )
    boards = [landing.board(bitcoin_id=coin) for coin in (refreshed_coin, stale_coin)]
    older_run = landing.run(FULL, 1)
    newer_run = landing.run(FULL, 2)
    landing.payload("kline", refreshed_coin, older_run, '"tripwire"')
    landing.payload("kline", stale_coin, older_run, [[epoch_millis(1), 0, 0, 0, 1, 0]])
    landing.payload(
        "kline", refreshed_coin, newer_run, [[epoch_millis(2), 0, 0, 0, 2, 0]]
    )
    landing.payload("market_chart", refreshed_coin, newer_run, '"tripwire"')

    def make_guarded_decoder(feed: str):
        def decode_records(document):
            has_sentinel = to_json(document).contains("tripwire")
            error_expr = raise_error(lit("a needless body was decoded"))
            return when(has_sentinel, error_expr).otherwise(
                FEEDS[feed].records(document)
            )

        return decode_records

    decoders = {feed: make_guarded_decoder(feed) for feed in ("kline", "market_chart")}
    with as_if_large(spark):
        tables = collect(
            spark,
            landing.land(),
            None,
            mode,
            [COIN],
            export=False,
            field_paths=decoders,
        )
    assert rows(tables["coin"].select("board_id", "date", "bitcoin")) == [
        (boards[0], day(2), 2.0),
        (boards[1], day(1), 1.0),
    ]


def test_daily_run_reads_and_writes_only_affected_month(spark, landing, store_dir):
    for _ in range(20):
        landing.board(vix_id=1)
    full_run = landing.run(FULL, 740)
    for day_number in range(1, 741):
        landing.bar(1, full_run, day_number, 1.0)
    for day_number in (741, 742, 743):
        landing.bar(1, landing.run(DAILY, day_number), day_number, 2.0)
        with rows_moved(spark) as row_counts:
            result = collection.volatility_series_daily(
                spark, landing.land(), store_dir
            )
    assert result.count() == 20 * 743
    assert 0 < row_counts["read"] < 1000 and 0 < row_counts["written"] < 400


def test_republishing_writes_files_only_for_changed_tables(spark, landing, store_dir):
    landing.board(vix_id=1, nasdaq_id=2)
    first_run = landing.run(DAILY, 1)
    landing.bar(1, first_run, 1, 1.0)
    landing.bar(2, first_run, 1, 1.0)
    data_dir = landing.land()
    log = CommitLog(spark, f"{store_dir}/site_files")
    site.site_publish(spark, data_dir, store_dir)
    paths_before = sorted(Path(store_dir).rglob("*"))
    folders_before = log.latest().folders
    site.site_publish(spark, data_dir, store_dir)
    assert sorted(Path(store_dir).rglob("*")) == paths_before

    landing.bar(1, landing.run(DAILY, 2), 2, 2.0)
    published = site.site_publish(spark, landing.land(), store_dir)
    assert len(set(folders_before) & set(log.latest().folders)) == 1
    assert rows(published.select("file_name", "file_text")) == [
        ("stock.csv", "date,nasdaq,sp500,sentiment\n2024-01-01,1.0,,\n"),
        ("vix_index.csv", "date,close_price\n2024-01-01,1.0\n2024-01-02,2.0\n"),
    ]


def test_collection_cleans_up_checkpoints(spark, landing, store_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    landing.board(vix_id=1)
    landing.bar(1, landing.run(FULL, 1), 1, 1.0)
    paths_before = set(checkpoint_dir.iterdir())
    collection.volatility_series_full(spark, landing.land(), store_dir)
    assert set(checkpoint_dir.iterdir()) == paths_before
