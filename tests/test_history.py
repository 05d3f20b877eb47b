"""Test stored history and quality checks against manually computed results. Day 1 is a Monday."""

from __future__ import annotations

import math

import pytest

from moodtape.plans import history, indicators, premiums, quality, sentiment
from tests.compare import rows, stored_rows
from tests.landing import LandingWriter, at, day
from tests.scale import JobStopped, stop_before_commit


def test_upsert_recovers_from_failure_and_is_idempotent(spark, landing, store_dir):
    landing.observe(1, 1, 1.0)
    nan_obs_id = landing.observe(1, 1, math.nan, loaded_at=at(60))
    landing.observe(1, 2, 7.0, loaded_at=at(60))
    retained_obs_id = landing.observe(1, 2, 2.0)
    data_dir = landing.land()

    with stop_before_commit("history", 2), pytest.raises(JobStopped):
        history.history_upsert(spark, data_dir, store_dir, increment_from=at(50))
    assert len(stored_rows(spark, f"{store_dir}/history")) == 2
    for _ in range(2):
        assert rows(
            history.history_upsert(spark, data_dir, store_dir, increment_from=at(50))
        ) == [
            (1, day(1), None, "live", nan_obs_id),
            (1, day(2), 2.0, "live", retained_obs_id),
        ]


def test_point_in_time_history_excludes_later_corrections(spark, landing):
    run_ids = [landing.run("daily", day_number, hours=22) for day_number in range(5)]
    landing.observe(1, 1, 10.0)
    landing.observe(1, 2, 20.0)
    landing.observe(1, 2, None, loaded_at=at(3))
    landing.observe(1, 1, 11.0, loaded_at=at(4))
    assert rows(history.history_as_known(spark, landing.land())) == [
        (run_ids[1], 1, day(1), 10.0, 0),
        (run_ids[2], 1, day(2), 20.0, 0),
        (run_ids[3], 1, day(1), 10.0, 2),
        (run_ids[4], 1, day(1), 11.0, 3),
    ]


def land_index_with_gaps(landing: LandingWriter) -> int:
    """Add an index: null on Thursday, 5 on Friday, 6 on Saturday, a Monday holiday, 10 on Wednesday."""
    series_id = landing.series("stock_index", calendar="north")
    landing.holiday("north", 8)
    landing.holiday("north", 8)
    for day_number, value in {4: None, 5: 5.0, 6: 6.0, 10: 10.0}.items():
        landing.observe(series_id, day_number, value)
    return series_id


def test_forward_fill_ignores_non_trading_days_and_their_values(spark, landing):
    series_id = land_index_with_gaps(landing)
    assert rows(quality.forward_fill(spark, landing.land())) == [
        (series_id, day(4), None, None, False),
        (series_id, day(5), 5.0, day(5), False),
        (series_id, day(9), 5.0, day(5), True),
        (series_id, day(10), 10.0, day(10), False),
    ]


def test_check_missing_reports_open_gap_for_stale_feed(spark, landing):
    series_id = land_index_with_gaps(landing)
    landing.observe(99, 15, 1.0)
    assert rows(quality.check_missing(spark, landing.land())) == [
        (series_id, day(4), day(4), 0, 1, False),
        (series_id, day(9), day(9), 1, 0, False),
        (series_id, day(11), day(15), 3, 0, True),
    ]


def test_publish_quarantines_invalid_days_and_skips_empty_output(
    spark, landing, store_dir
):
    series_id = land_index_with_gaps(landing)
    expected_clean_rows = [
        (series_id, day(5), 5.0, False),
        (series_id, day(9), 5.0, True),
        (series_id, day(10), 10.0, False),
    ]
    report_df = quality.validated_publish(spark, landing.land(), store_dir)
    assert rows(report_df) == [(series_id, 1, 1, 0, 2, 1, 20 / 3)]
    assert stored_rows(spark, f"{store_dir}/clean_history") == expected_clean_rows
    assert stored_rows(spark, f"{store_dir}/rejected_days") == [
        (series_id, day(4), None, "missing"),
        (series_id, day(6), 6.0, "off_calendar"),
    ]

    landing.observe(series_id, 5, 0.0)
    landing.observe(series_id, 10, -1.0)
    report_df = quality.validated_publish(spark, landing.land(), store_dir)
    assert rows(report_df) == [(series_id, 1, 1, 2, 0, 0, None)]
    assert stored_rows(spark, f"{store_dir}/clean_history") == expected_clean_rows


def test_yearly_high_low_window_spans_exactly_365_days(spark, landing):
    falling_id = landing.series("coin")
    rising_id = landing.series("coin")
    for day_number in range(1, 801):
        landing.observe(falling_id, day_number, 1000.0 - day_number)
        landing.observe(rising_id, day_number, float(day_number))
    result_df = indicators.rolling_indicators(spark, landing.land())
    ranges = [
        row[2]
        for row in rows(result_df.selectExpr("series_id", "date", "high_365 - low_365"))
    ]
    assert ranges == [min(elapsed_days, 364) for elapsed_days in range(800)] * 2


def test_signals_start_with_buy_and_alternate(spark, landing):
    board_id = landing.board(sentiment_id=1, sp500_id=2)
    for day_number, score in enumerate(
        [90.0, 24.9, 10.0, 75.9, 76.0, 99.0, -5.0], start=1
    ):
        landing.observe(1, day_number, score)
        landing.observe(2, day_number, float(day_number))
    assert rows(sentiment.band_signals(spark, landing.land())) == [
        (board_id, "stock", day(2), "buy", 24.9, 2.0, None),
        (board_id, "stock", day(5), "sell", 76.0, 5.0, 150.0),
        (board_id, "stock", day(7), "buy", -5.0, 7.0, None),
    ]


def test_correlation_is_null_for_constant_series(spark, landing):
    board_id = landing.board(sentiment_id=1, vix_id=2)
    for day_number, score in enumerate([10.0, 30.0, 20.0, 70.0]):
        landing.observe(1, day_number, score)
        landing.observe(2, day_number, 0.1)
    result_df = sentiment.sentiment_price_correlation(spark, landing.land())
    assert rows(result_df) == [(board_id, "vix", 3, None)]


def test_mean_reversion_recovers_known_decay_from_ten_pairs(spark, landing):
    decaying_id, constant_id, too_short_id = 1, 2, 3
    for local_coin_id in (decaying_id, constant_id, too_short_id):
        landing.board(
            board_id=local_coin_id,
            local_coin_id=local_coin_id,
            bitcoin_id=constant_id,
            fx_id=constant_id,
        )
    for day_number in range(13):
        price = 10.0 if day_number == 6 else 1.02 + 0.16 * 0.5**day_number
        landing.observe(decaying_id, day_number, price)
        landing.observe(constant_id, day_number, 1.0)
        landing.observe(too_short_id, day_number, price if day_number else None)
    [fit] = rows(premiums.premium_mean_reversion(spark, landing.land()))
    assert fit == pytest.approx((decaying_id, 10, 0.5, 1.0, 2.0, 1.0))
