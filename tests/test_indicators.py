"""Test that rolling indicators shuffle observations once and still pre-aggregate skewed series."""

from __future__ import annotations

import datetime as dt
from unittest.mock import patch

import pytest

from moodtape.operators import history, skew
from moodtape.plans.indicators import rolling_indicators
from moodtape.sources.tables import read_table
from tests.compare import assert_results_equal, query_expected_result, rows


def test_observations_are_shuffled_once(spark, sample_dir, capsys):
    rolling_indicators(spark, sample_dir).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_skewed_series_is_partially_aggregated_before_shuffle(spark, landing, capsys):
    skewed_id = landing.series("coin")
    sparse_id = landing.series("coin")
    for write_index in range(60):
        landing.observe(skewed_id, write_index % 3, float(write_index))
    for day_number in (-20_100, -19_800, -19_700, 1, 365, 366):
        landing.observe(sparse_id, day_number, float(abs(day_number)))
    data_dir = landing.land()
    with patch.object(skew, "ROWS_PER_SHARD", 10):
        result_df = rolling_indicators(spark, data_dir)
    result_df.explain()
    assert (
        "partial_max_by"
        in capsys.readouterr().out.rpartition("Exchange hashpartitioning")[2]
    )
    assert_results_equal(
        result_df, query_expected_result(data_dir, "rolling_indicators")
    )


@pytest.mark.parametrize("rows_per_shard", [1, 5, 100])
def test_deduplication_matches_stored_days_for_nulls_nans_and_duplicates(
    spark, landing, rows_per_shard
):
    for series_id in (1, 2, None):
        landing.observe(series_id, 1, 1.0)
        landing.observe(series_id, 1, None if series_id == 1 else float("nan"))
        landing.observe(series_id, 2, 3.0, obs_id=None)
        landing.add("observations", series_id=series_id, obs_value=4.0)
    for _ in range(2):
        landing.observe(1, 3, 5.0, obs_id=77)
    landing.observe(1, 3, 6.0, obs_id=None)
    observations_df = read_table(spark, landing.land(), "observations")
    with patch.object(skew, "ROWS_PER_SHARD", rows_per_shard):
        assert rows(history.deduplicate_days_by_series(observations_df)) == rows(
            history.stored_days(observations_df)
        )


def test_null_date_gets_own_window_and_empty_input_returns_no_rows(spark, landing):
    series_id = landing.series("coin")
    assert rows(rolling_indicators(spark, landing.land())) == []
    landing.add("observations", series_id=series_id, obs_value=4.0)
    landing.observe(series_id, 1, 2.0)
    assert rows(rolling_indicators(spark, landing.land())) == [
        (series_id, dt.date(2024, 1, 1), 2.0, 2.0, 2.0, 2.0, 2.0, -50.0),
        (series_id, None, 4.0, 4.0, 4.0, 4.0, 4.0, 0.0),
    ]
