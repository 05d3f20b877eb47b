"""Streaming results match batch results regardless of batching, arrival order and restarts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from time import monotonic, sleep

import pytest
from pyspark.errors import StreamingQueryException

from moodtape.sinks import table
from moodtape.sinks.commits import CommitLog
from moodtape.sources.tables import read_table
from moodtape.streaming import observations, payloads, quotes
from moodtape.streaming.runner import TriggerConfig
from tests.compare import assert_results_equal, query_expected_result, rows, stored_rows
from tests.landing import at, day, epoch_millis
from tests.scale import rows_moved, stop_before_commit

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def test_ingestion_writes_records_and_quarantine_exactly_once(
    spark, messy_dir, store_dir
):
    for _ in range(2):
        records = payloads.stream_payload_ingest(
            spark, messy_dir, store_dir, ONE_FILE_PER_BATCH
        )
    assert_results_equal(
        records, query_expected_result(messy_dir, "stream_payload_ingest")
    )
    rejects = spark.read.parquet(f"{store_dir}/decoded_payloads/data").filter(
        "table = 'quarantine'"
    )
    assert_results_equal(
        rejects.drop("date", "value", "table"),
        query_expected_result(messy_dir, "payload_quarantine"),
    )


def test_ingestion_supports_partitioned_source_table(spark, messy_dir, tmp_path):
    responses = read_table(spark, messy_dir, "raw_payloads").coalesce(1)
    responses.write.parquet(f"{tmp_path}/raw_payloads.parquet", partitionBy="run_id")
    records = payloads.stream_payload_ingest(spark, str(tmp_path))
    assert_results_equal(
        records, query_expected_result(messy_dir, "stream_payload_ingest")
    )


def test_corrections_after_seven_days_are_routed_to_late_values(
    spark, landing, store_dir
):
    landing.observe(1, 1, 1.0)
    observations.stream_upsert(spark, landing.land(), store_dir)
    on_time_obs_id = landing.observe(1, 1, 2.0, loaded_at=at(8, 23.9))
    late_obs_id = landing.observe(1, 1, 3.0, loaded_at=at(9, 0))
    result = observations.stream_upsert(spark, landing.land(), store_dir)
    assert rows(result) == [(1, day(1), 2.0, "live", on_time_obs_id)]
    late_rows = stored_rows(spark, f"{store_dir}/late_values")
    assert late_rows == [(1, day(1), 3.0, "live", late_obs_id, at(9, 0))]


def test_primary_response_missing_run_date_retracts_fallback_row(
    spark, landing, store_dir
):
    coin = landing.series("coin", symbol="A")
    board = landing.board(bitcoin_id=coin)
    run = landing.run("daily", 2)
    landing.payload("market_chart", coin, run, {"prices": [[epoch_millis(2), 5]]})
    result = payloads.stream_coin_panel(spark, landing.land(), store_dir)
    assert rows(result) == [(board, day(2), None, 5.0, None, None, None)]
    landing.payload("kline", coin, run, [[epoch_millis(1), 0, 0, 0, 6, 0]])
    assert rows(payloads.stream_coin_panel(spark, landing.land(), store_dir)) == []


def test_alerts_are_appended_and_band_state_persists_across_batches(
    spark, landing, store_dir
):
    series = landing.series("stock_sentiment")
    landing.observe(series, 1, 50.0)
    fear_obs_id = landing.observe(series, 3, 44.9)
    observations.stream_band_alerts(spark, landing.land(), store_dir)
    [first_folder] = CommitLog(spark, f"{store_dir}/band_alerts").latest().folders

    landing.observe(series, 2, 99.0)
    correction_obs_id = landing.observe(series, 3, 56.0)
    assert rows(observations.stream_band_alerts(spark, landing.land(), store_dir)) == [
        (fear_obs_id, series, day(3), 44.9, "Neutral", "Fear"),
        (correction_obs_id, series, day(3), 56.0, "Fear", "Greed"),
    ]
    assert first_folder in CommitLog(spark, f"{store_dir}/band_alerts").latest().folders


def test_processing_time_trigger_picks_up_new_files(spark, landing, store_dir):
    def wait_for_batch(batch_id: int) -> None:
        deadline = monotonic() + 120
        while CommitLog(spark, f"{store_dir}/live_cards").latest().progress != batch_id:
            assert monotonic() < deadline and not future.done()
            sleep(0.1)

    series = landing.series("crypto_sentiment")
    landing.observe(series, 1, 10.0)
    stream = observations.stream_sentiment_cards
    trigger = TriggerConfig(every="100 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(stream, spark, landing.land(), store_dir, trigger)
        try:
            wait_for_batch(0)
            landing.observe(series, 2, 80.5)
            landing.land()
            wait_for_batch(1)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert rows(future.result()) == [(series, day(2), 80.0, "Extreme Greed", "#15803d")]


def test_late_observations_append_alert_retractions_and_corrections(
    spark, landing, store_dir
):
    retracted_series = landing.series("stock_sentiment")
    corrected_series = landing.series("crypto_sentiment")
    for series, first_id in ((retracted_series, 1), (corrected_series, 11)):
        landing.observe(series, 1, 50.0, obs_id=first_id)
        landing.observe(series, 3, 30.0, obs_id=first_id + 2)
    observations.stream_band_alerts(spark, landing.land(), store_dir)
    folders_before = CommitLog(spark, f"{store_dir}/band_alerts").latest().folders

    landing.observe(retracted_series, 2, 40.0, obs_id=2)
    landing.observe(corrected_series, 2, 60.0, obs_id=12)
    data_dir = landing.land()
    with stop_before_commit("band_alerts", 2), pytest.raises(StreamingQueryException):
        observations.stream_band_alerts(spark, data_dir, store_dir)
    assert rows(observations.stream_band_alerts(spark, data_dir, store_dir)) == [
        (2, retracted_series, day(2), 40.0, "Neutral", "Fear"),
        (12, corrected_series, day(2), 60.0, "Neutral", "Greed"),
        (13, corrected_series, day(3), 30.0, "Greed", "Fear"),
    ]
    alert_log = stored_rows(spark, f"{store_dir}/band_alerts")
    assert sorted(
        (batch_id, obs_id, entry_type) for obs_id, *_, entry_type, batch_id in alert_log
    ) == [
        (0, 3, "raised"),
        (0, 13, "raised"),
        (1, 2, "raised"),
        (1, 3, "retracted"),
        (1, 12, "raised"),
        (1, 13, "corrected"),
    ]
    assert set(folders_before) <= set(
        CommitLog(spark, f"{store_dir}/band_alerts").latest().folders
    )


@pytest.mark.parametrize(
    "stream",
    [
        observations.stream_upsert,
        observations.stream_sentiment_cards,
        observations.stream_band_alerts,
        quotes.stream_daily_close,
        quotes.stream_daily_premium,
        payloads.stream_coin_panel,
    ],
)
def test_small_batch_on_large_store_reads_and_writes_few_rows(
    spark, landing, store_dir, stream
):
    days = range(1, 21)
    runs = {day_number: landing.run("daily", day_number) for day_number in days}

    def add_source_rows(
        series: int, day_number: int, value: float, **overrides
    ) -> None:
        landing.observe(series, day_number, value, **overrides)
        landing.tick(
            series, at(day_number), value, received_at=at(day_number, 12 + value)
        )
        landing.payload(
            "market_chart",
            series,
            runs[day_number],
            {"prices": [[epoch_millis(day_number), value]]},
        )

    for _ in range(600):
        series = landing.series("crypto_sentiment")
        landing.board(local_coin_id=series, bitcoin_id=series, fx_id=series)
        for day_number in days:
            add_source_rows(series, day_number, 1.0)
    stream(spark, landing.land(), store_dir)

    add_source_rows(7, 3, 99.0, obs_id=0)
    with rows_moved(spark) as row_counts:
        stream(spark, landing.land(), store_dir)
    # The store has 12,000 daily values. Boards and catalog (600 rows each) are read a few times.
    assert row_counts["read"] < 6000 and 0 < row_counts["written"] < 5


def test_merge_on_read_table_applies_merge_rule_during_compaction(
    spark, store_dir, monkeypatch
):
    monkeypatch.setattr(table, "MAX_FOLDERS_PER_PERIOD", 3)
    merge_rule = table.MergeRule(["key"], ["version"], summed=["uses"])
    target = table.MergeOnReadTable(
        spark, store_dir, "key int, version int, uses long", merge_rule, None
    )
    for version in (2, 5, 1, 4, 3):
        target.append(
            spark.createDataFrame([(1, version, 1), (1, 0, 1)], target.schema)
        )
    assert len(target.folders) == 2
    assert rows(target.read()) == stored_rows(spark, store_dir) == [(1, 5, 10)]
