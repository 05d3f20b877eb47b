"""Tests for decoding provider responses. All payloads, valid or malformed, are synthetic."""

from __future__ import annotations

import math

from moodtape.plans import decoding, providers
from moodtape.sources.feeds import SPOT_RATE_HEADING
from tests.compare import rows
from tests.landing import day, epoch_millis


def make_candle(day_number: int, close) -> list:
    return [epoch_millis(day_number), "1", "3", "0.5", close, "9"]


def make_spot_rate_page(rate: str) -> str:
    return f"<table><tr><th>{SPOT_RATE_HEADING}</th><td> {rate}원 </td></tr></table>"


def test_kline_decode_skips_invalid_candles_and_keeps_first_per_day(spark, landing):
    stringified_candle = str(make_candle(4, 7))
    candles = [
        make_candle(1, "2.41237"),
        None,
        make_candle(2, "n/a"),
        make_candle(1, 5),
        stringified_candle,
    ]
    landing.payload("kline", 1, 1, candles)
    landing.payload("kline", 1, 1, [make_candle(1, 6), make_candle(3, 0.00005)])
    landing.payload("kline", 1, 1, [make_candle(5, 6)], http_status=500)
    assert rows(decoding.kline_decode(spark, landing.land())) == [
        (1, 1, day(1), 2.4124),
        (1, 1, day(3), 0.0001),
    ]


def test_stock_sentiment_uses_latest_point_from_first_valid_response(spark, landing):
    def add_response(*points) -> None:
        data = [{"x": x, "y": y} for x, y in points]
        landing.payload(
            "stock_sentiment", 1, 1, {"sentiment_historical": {"data": data}}
        )

    add_response((epoch_millis(1), "none"))
    add_response(
        (epoch_millis(1, 15), 44.5),
        (epoch_millis(1), 10),
        (epoch_millis(2), 3),
        (epoch_millis(2), "45.5"),
    )
    add_response((epoch_millis(1, 20), 99), (epoch_millis(3), 99))
    assert rows(decoding.stock_sentiment_decode(spark, landing.land())) == [
        (1, 1, day(1), 44),
        (1, 1, day(2), 46),
    ]


def test_source_fallback_applies_per_series_not_per_day(spark, landing):
    listed_id, no_candles_id, unlisted_id = (
        landing.series("coin", symbol=symbol) for symbol in ("A", "B", None)
    )
    for series_id in (listed_id, no_candles_id, unlisted_id):
        landing.payload(
            "kline",
            series_id,
            1,
            [] if series_id == no_candles_id else [make_candle(1, 10)],
        )
        landing.payload(
            "market_chart",
            series_id,
            1,
            {"prices": [[epoch_millis(2), 19], [epoch_millis(2), 20]]},
        )
    assert rows(decoding.source_fallback(spark, landing.land())) == [
        (listed_id, 1, day(1), 10.0, "kline"),
        (no_candles_id, 1, day(2), 20.0, "market_chart"),
        (unlisted_id, 1, day(2), 20.0, "market_chart"),
    ]


def test_fx_rate_falls_back_to_latest_close_within_five_days(spark, landing):
    run_id = landing.run("daily", 10)
    for fx_id in range(1, 6):
        landing.board(fx_id=fx_id)
        landing.bar(fx_id, run_id, 5 if fx_id == 5 else 6, 1400.0)
    landing.payload("fx_spot", 1, run_id, make_spot_rate_page("1,417.00"))
    landing.payload("fx_spot", 1, run_id, make_spot_rate_page("-"))
    landing.payload("fx_spot", 2, run_id, make_spot_rate_page("0"))
    landing.bar(4, run_id, 7, math.nan)
    assert rows(decoding.quote_fallback(spark, landing.land())) == [
        (1, run_id, 1417.0, "spot"),
        (2, run_id, 0.0, "spot"),
        (3, run_id, 1400.0, "close"),
        (4, run_id, None, "none"),
        (5, run_id, None, "none"),
    ]


def test_fx_table_extract_preserves_row_positions(spark, landing):
    table_rows = [
        ["2024.01.03", "<b>1,417.5</b>"],
        ["closed"],
        ["2024.1.2", "n/a"],
        ["2024.1.1", "9"],
    ]
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>"
        for row in table_rows
    )
    page = f'<table class="tbl_exchange"><tr><th>day</th></tr>{body}</table>'
    payload_id = landing.payload("fx_table", 1, landing.run("full", 3), page * 2)
    assert rows(decoding.fx_table_extract(spark, landing.land())) == [
        (payload_id, 1, 1, 1, day(3), 1417.5),
        (payload_id, 4, 1, 1, day(1), 9.0),
    ]


def test_quarantine_reports_first_matching_reason(spark, landing):
    expected = [
        (landing.payload("kline", 1, 1, None, http_status=None), 0, "http_error"),
        (landing.payload("kline", 1, 1, " \r\n"), 0, "blank_body"),
        (landing.payload("foreign_ticker", 1, 1, '{"price": 1}<html>'), 0, "bad_json"),
        (landing.payload("kline", 1, 1, [make_candle(1, None)]), 0, "no_records"),
        (landing.payload("fx_spot", 1, 1, "<html>"), 0, "no_records"),
        (landing.payload("rumours", 1, 1, "{"), 0, "no_records"),
        (
            landing.payload("kline", 1, 1, [make_candle(1, 1), [], make_candle(1, 1)]),
            2,
            "bad_record",
        ),
    ]
    landing.payload("foreign_ticker", 1, 1, {"price": 0})
    quarantine_df = providers.payload_quarantine(spark, landing.land())
    assert rows(quarantine_df.select("payload_id", "position", "reason")) == expected


def test_backfill_gaps_exclude_closed_market_days(spark, landing):
    run_id = landing.run("full", 6)

    def add_response(day_number: int, output) -> None:
        body = {"result": {"output": output}}
        landing.payload("gold_daily", 1, run_id, body, request_date=day(day_number))

    add_response(1, [{"end_pr": "190,500"}])
    add_response(2, [])
    add_response(3, [{"end_pr": "-"}, {"end_pr": "1"}])
    add_response(3, None)
    add_response(5, [{"end_pr": 1}])
    add_response(9, None)
    assert rows(providers.gold_backfill_gaps(spark, landing.land())) == [
        (1, day(3), 2),
        (1, day(4), 0),
        (1, day(6), 0),
    ]
