"""Check report edge cases on small inputs against hand-calculated results."""

from __future__ import annotations

from math import inf, nan

from pytest import approx

from moodtape.plans import (
    collection,
    consolidation,
    history,
    premiums,
    providers,
    quality,
    quotes,
    sentiment,
)
from tests.compare import rows
from tests.landing import LandingWriter, at, day, epoch_millis


def observe(
    landing: LandingWriter, series: int, *writes: tuple[int, float | None]
) -> None:
    for day_number, value in writes:
        landing.observe(series, day_number, value)


def make_candles(*closes: tuple[int, float]) -> list[list]:
    return [
        [epoch_millis(day_number), 0, 0, 0, close, 0] for day_number, close in closes
    ]


def test_successful_retry_clears_provider_failure(spark, landing):
    landing.payload("kline", 1, 1, make_candles((1, 1)), http_status=500)
    landing.payload("kline", 1, 1, [*make_candles((1, 1), (1, 2)), ["bad"]])
    landing.payload("kline", 2, 1, None, http_status=None)
    landing.payload("kline", 3, 1, [])
    landing.payload("unknown", 1, 1, make_candles((1, 1)))
    assert rows(providers.provider_health(spark, landing.land())) == [
        (1, "kline", 4, 2, 2, 3, 2),
        (1, "unknown", 1, 0, 0, 1, 1),
    ]


def test_provisional_close_is_compared_with_latest_subsequent_run(spark, landing):
    coin = landing.series("coin", symbol="A")
    landing.payload("kline", coin, landing.run("daily", 1), make_candles((1, 7)))
    landing.payload("kline", coin, landing.run("daily", 1), make_candles((1, 150)))
    landing.payload(
        "kline", coin, landing.run("daily", 2), make_candles((1, 120), (2, 5))
    )
    latest_run = landing.run("full", 3)
    landing.payload(
        "market_chart",
        coin,
        latest_run,
        {"prices": [[epoch_millis(1), 100], [epoch_millis(2), 5]]},
    )
    assert rows(providers.provisional_close_audit(spark, landing.land())) == [
        (coin, day(1), 150.0, 100.0, latest_run, 50.0, True)
    ]


def test_backup_diff_compares_numeric_values_by_date(spark, landing):
    backup_csv = (
        "date,price\n2024-01-01,1.50\n2024-01-02,2\n2024-01-04,4\n2024-01-05,n/a"
    )
    current_csv = "price,date\n1.5,2024-01-01\n2,2024-01-02\n3,2024-01-03\n,2024-01-05\n2.5,2024-01-02"
    landing.file(1, "backup", "a.csv", backup_csv)
    landing.file(1, "data", "a.csv", current_csv)
    landing.file(1, "backup", "gone.csv", "date,price\n2024-01-01,")
    landing.file(1, "data", "new.csv", current_csv)
    assert rows(consolidation.backup_diff(spark, landing.land())) == [
        (1, "a.csv", day(2), "revised", 2.0, 2.5),
        (1, "a.csv", day(3), "added", None, 3.0),
        (1, "a.csv", day(4), "removed", 4.0, None),
        (1, "gone.csv", day(1), "removed", None, None),
    ]


def test_collection_report_has_five_rows_per_board(spark, landing):
    board = landing.board(nasdaq_id=1, sp500_id=2, vix_id=3)
    full_run = landing.run("full", 2)
    for series, day_number, close in (
        (1, 1, 1.0),
        (2, 1, 1.0),
        (1, 2, None),
        (3, 2, None),
    ):
        landing.bar(series, full_run, day_number, close)
    landing.bar(3, landing.run("daily", 3), 3, 20.0)
    data_dir = landing.land()
    empty_stats = (0, 0, None, None)
    common_rows = [
        (board, name, *empty_stats) for name in ("coin", "coin_premium", "gold_premium")
    ]
    common_rows.append((board, "stock", 2, 4, day(1), day(2)))
    full_row = (board, "volatility", *empty_stats)
    daily_row = (board, "volatility", 1, 0, day(3), day(3))
    assert rows(collection.collect_all_full(spark, data_dir)) == [
        *common_rows,
        full_row,
    ]
    assert rows(collection.collect_all_daily(spark, data_dir)) == [
        *common_rows,
        daily_row,
    ]


def test_revision_report_ignores_reverted_changes(spark, landing):
    observe(
        landing,
        1,
        (1, 1.0),
        (1, 2.0),
        (1, 1.0),
        (2, None),
        (2, nan),
        (3, 0.0),
        (3, 1.0),
    )
    observe(landing, 1, (4, 2.0), (4, 2.0), (5, 1.0), (5, inf))
    landing.observe(1, 4, 3.0, loaded_at=at(10, 0))
    assert rows(history.revision_report(spark, landing.land())) == [
        (1, day(3), 0.0, 1.0, 2, None, 0),
        (1, day(4), 2.0, 3.0, 3, 50.0, 6),
        (1, day(5), 1.0, None, 2, None, 0),
    ]


def test_day_overwritten_with_null_is_stored_without_value(spark, landing):
    observed_series = landing.series("coin")
    empty_series = landing.series("fx")
    observe(
        landing, observed_series, (1, nan), (2, -1.0), (3, 0.0), (4, 5.0), (4, None)
    )
    observe(landing, 9, (1, None))
    data_dir = landing.land()
    assert rows(history.series_coverage(spark, data_dir)) == [
        (observed_series, "coin", 5, 4, 2, day(2), day(3)),
        (empty_series, "fx", 0, 0, 0, None, None),
    ]
    assert rows(history.latest_values(spark, data_dir)) == [
        (observed_series, day(4), None, day(3), 0.0),
        (9, day(1), None, None, None),
    ]


def test_trailing_period_bounds_are_inclusive(spark, landing):
    landing.run("daily", 100, hours=0)
    observe(landing, 1, (9, 0.0), (69, 8.0), (70, 2.0), (100, 4.0), (101, 1.0))
    assert rows(history.trailing_period_summary(spark, landing.land())) == [
        (1, "180", 4, 0.0, 4.0, 0.0, 8.0, None),
        (1, "30", 2, 2.0, 4.0, 2.0, 4.0, 100.0),
        (1, "365", 4, 0.0, 4.0, 0.0, 8.0, None),
        (1, "90", 3, 8.0, 4.0, 2.0, 8.0, -50.0),
        (1, "all", 5, 0.0, 1.0, 0.0, 8.0, None),
    ]


def test_weekly_aggregation_spans_year_boundary(spark, landing):
    observe(
        landing,
        1,
        (364, 9.0),
        (366, 3.0),
        (367, -1.0),
        (368, 7.0),
        (371, 4.0),
        (372, None),
    )
    assert rows(history.weekly_chart_series(spark, landing.land())) == [
        (1, day(358), 1, 9.0, 9.0, 9.0, 9.0),
        (1, day(365), 4, 3.0, 7.0, -1.0, 4.0),
    ]


def test_archive_backfills_gaps_without_overwriting_live_values(spark, landing):
    observe(landing, 1, (2, 20.0), (3, 30.0), (3, None))
    for day_number in (1, 2, 3):
        landing.observe(1, day_number, float(day_number), origin="archive")
    landing.observe(1, 4, 4.0, origin="Live")
    assert rows(history.splice_history(spark, landing.land())) == [
        (1, day(1), 1.0, "archive"),
        (1, day(2), 20.0, "live"),
        (1, day(3), 3.0, "archive"),
    ]


def test_holiday_on_weekend_is_flagged_as_weekend(spark, landing):
    stock_index = landing.series("stock_index", calendar="A")
    coin = landing.series("coin")
    for calendar, day_number in (("A", 1), ("A", 1), ("B", 2), ("A", 6)):
        landing.holiday(calendar, day_number)
    for series in (stock_index, coin):
        observe(landing, series, (1, 1.0), (1, nan), (2, 2.0), (6, 6.0))
    assert rows(quality.check_calendar(spark, landing.land())) == [
        (stock_index, day(1), "holiday", None),
        (stock_index, day(6), "weekend", 6.0),
    ]


def test_price_change_of_exactly_25_percent_is_not_an_outlier(spark, landing):
    price_series = landing.series("coin")
    score_series = landing.series("stock_sentiment")
    observe(
        landing,
        price_series,
        (1, 64.0),
        (2, 80.0),
        (3, 60.0),
        (4, 0.0),
        (5, 75.5),
        (6, 56.0),
    )
    observe(landing, score_series, (1, 0.0), (2, 100.0), (3, 100.5))
    assert rows(quality.check_outliers(spark, landing.land())) == [
        (price_series, day(4), "non_positive", 0.0, None),
        (price_series, day(5), "large_move", 75.5, 60.0),
        (price_series, day(6), "large_move", 56.0, 75.5),
        (score_series, day(3), "score_range", 100.5, None),
    ]


def test_band_spells_and_breadth_ignore_missing_values(spark, landing):
    first_series = landing.series("crypto_sentiment")
    second_series = landing.series("crypto_sentiment")
    observe(landing, first_series, (1, 24.5), (2, None), (9, 0.5), (10, 25.0))
    observe(landing, second_series, (1, 55.9), (2, 45.1))
    data_dir = landing.land()
    assert rows(sentiment.band_spells(spark, data_dir)) == [
        (first_series, day(1), day(9), "Extreme Fear", 2, 12.5, "Fear"),
        (first_series, day(10), day(10), "Fear", 1, 25.0, None),
        (second_series, day(1), day(2), "Neutral", 2, 50.5, None),
    ]
    assert rows(sentiment.sentiment_breadth(spark, data_dir).drop("kind")) == [
        (day(1), "Extreme Fear", 1, 0.5),
        (day(1), "Neutral", 1, 0.5),
        (day(2), "Neutral", 1, 1.0),
        (day(9), "Extreme Fear", 1, 1.0),
        (day(10), "Fear", 1, 1.0),
    ]


def test_forward_return_uses_first_price_from_day_30_through_37(spark, landing):
    landing.observe(1, 0, 10.0)
    future_prices = (
        [(29, 1.0), (30, 150.0), (31, 1.0)],
        [(37, 75.0)],
        [(29, 1.0), (38, 1.0)],
    )
    for series, prices in enumerate(future_prices, start=2):
        landing.board(sentiment_id=1, sp500_id=series)
        observe(landing, series, (0, 100.0), *prices)
    assert rows(sentiment.band_forward_returns(spark, landing.land())) == [
        (1, "stock", "Extreme Fear", 1, 50.0, 1.0),
        (2, "stock", "Extreme Fear", 1, -25.0, 0.0),
    ]


def test_premium_forward_fills_only_fx_rate(spark, landing):
    board = landing.board(local_coin_id=1, bitcoin_id=2, fx_id=3)
    observe(landing, 1, (1, 1.0), (5, 2100.0), (7, 1900.0), (8, 1.0))
    observe(landing, 2, (1, 1.0), (5, 2.0), (7, 2.0))
    observe(landing, 3, (5, 1000.0), (6, 0.0))
    assert rows(premiums.premium_carried_fx(spark, landing.land())) == [
        (board, "coin", day(5), 2100.0, 2.0, 1000.0, 0, 5.0),
        (board, "coin", day(7), 1900.0, 2.0, 1000.0, 2, -5.0),
    ]


def test_tie_for_tenth_rank_is_broken_by_lowest_board_id(spark, landing):
    landing.observe(1, 1, 10.0)
    for series, local_price in enumerate(
        [101.0, 98.0, 102.004, *range(111, 120)], start=2
    ):
        landing.board(local_coin_id=series, bitcoin_id=1, fx_id=1)
        landing.observe(series, 1, float(local_price))
    top_nine_rows = [
        (day(1), rank, 13 - rank, 20.0 - rank, 12) for rank in range(1, 10)
    ]
    tenth_row = (day(1), 10, 2, -2.0, 12)
    assert rows(premiums.premium_daily_leaders(spark, landing.land())) == [
        *top_nine_rows,
        tenth_row,
    ]


def test_reconciliation_uses_last_quote_of_utc_day(spark, landing):
    landing.tick(1, at(1, 23.9), 5.0)
    landing.tick(1, at(1, 23.9), 1000.0, received_at=at(30))
    landing.tick(1, at(1, 23.95), 0.0)
    landing.tick(1, at(2, 0), 1000.0)
    landing.tick(1, at(3), 1000.0)
    observe(landing, 1, (1, 991.0), (2, 1011.0), (3, 1000.0), (3, None), (4, 1.0))
    assert rows(quotes.close_reconciliation(spark, landing.land())) == [
        (1, day(1), 1000.0, 991.0, approx(-0.9), "agrees"),
        (1, day(2), 1000.0, 1011.0, approx(1.1), "differs"),
        (1, day(3), 1000.0, None, None, "not_stored"),
    ]
