"""Tests for the CLI and working directory resolution."""

from __future__ import annotations

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from moodtape import cli
from moodtape.jobs import all_jobs
from moodtape.session import get_shared_dir, resolve_store_dir
from tests.compare import rows, stored_rows
from tests.landing import day, epoch_millis


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_jobs().keys()


def test_collect_rebuilds_by_default_and_is_incremental_with_daily_flag(
    spark, landing, store_dir
):
    board = landing.board(vix_id=1)
    landing.bar(1, landing.run("full", 1), 1, 10.0)
    landing.bar(1, landing.run("daily", 2), 2, 20.0)
    command = ["collect", landing.land(), store_dir, "--table", "volatility"]
    expected = [(board, day(1), 10.0), (board, day(2), 20.0)]

    cli.main(command)
    assert stored_rows(spark, f"{store_dir}/volatility") == expected[:1]
    cli.main([*command, "--daily"])
    assert stored_rows(spark, f"{store_dir}/volatility") == expected
    assert sorted(path.name for path in Path(store_dir).iterdir()) == [
        "exports",
        "volatility",
    ]


def test_ingests_and_consolidates_local_csv_files(spark, tmp_path):
    csv_path = tmp_path / "tree" / "7" / "data" / "btc_price.csv"
    csv_path.parent.mkdir(parents=True)
    csv_path.write_text("date,price\n2024-01-01,42.5\n", encoding="utf-8-sig")
    data_dir = str(tmp_path / "landed")
    output = str(tmp_path / "result")

    cli.main(["land-csv", str(tmp_path / "tree"), data_dir])
    cli.main(["run", "consolidate_coins", data_dir, "--output", output])
    assert rows(spark.read.parquet(output).select("board_id", "date", "btc")) == [
        (7, day(1), 42.5)
    ]


def test_imports_with_custom_field_mappings_and_exports_csv(
    landing, store_dir, tmp_path
):
    mappings = {
        "spellings": {"stock": {"sentiment": ["mood"]}},
        "field_paths": {
            "stock_sentiment": {"records": "$", "time": "$[0]", "value": "$[1]"}
        },
    }
    (tmp_path / "names.json").write_text(json.dumps(mappings))
    landing.file(
        landing.board(sentiment_id=1), "site", "stock.csv", "date,mood\n2024-01-01,7.5"
    )
    landing.payload(
        "stock_sentiment", 1, landing.run("daily", 2), [[epoch_millis(2), 8]]
    )

    options = ["--store-dir", store_dir, "--names", str(tmp_path / "names.json")]
    cli.main(["run", "collect_from_site_history", landing.land(), *options])
    cli.main(["write-csv", store_dir, str(tmp_path / "tree")])
    lines = (tmp_path / "tree" / "1" / "site" / "stock.csv").read_text().splitlines()
    assert lines == [
        "date,nasdaq,sp500,sentiment",
        "2024-01-01,,,7.5",
        "2024-01-02,,,8.0",
    ]


def test_cleans_up_intermediate_data_after_writing_output(spark, messy_dir, tmp_path):
    shared_dir = Path(get_shared_dir(spark))
    before = set(shared_dir.iterdir())
    cli.main(
        ["run", "intraday_premium", messy_dir, "--output", str(tmp_path / "result")]
    )
    assert set(shared_dir.iterdir()) == before
    assert spark.read.parquet(str(tmp_path / "result")).count() > 0


def test_rejects_unsupported_job_option():
    with pytest.raises(SystemExit, match="latest_n takes no pace"):
        cli.main(["run", "latest_n", "anywhere", "--every", "1 minute"])


def test_store_dir_defaults_to_unique_subdirectory_of_shared_dir(spark):
    first = resolve_store_dir(spark, None)
    second = resolve_store_dir(spark, None)
    assert first != second
    assert str(Path(first).parent) == spark.conf.get("spark.checkpoint.dir")


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
