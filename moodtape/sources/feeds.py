"""Provider feed definitions: how to extract records and parse their dates and values.

To onboard a new provider, add its definition to ``FEEDS``. This registry drives decoding,
quarantine, health reports and streaming ingestion.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from enum import Enum
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    get,
    lit,
    size,
    struct,
    transform,
    try_variant_get,
)

from moodtape.functions import dates, html
from moodtape.functions.json import is_valid_json, json_path
from moodtape.functions.numbers import (
    first_number_text,
    parse_localized_number,
    parse_number,
    parse_whole_number,
)

# Markers for scraping provider pages: a row heading, a currency sign and two CSS classes.
SPOT_RATE_HEADING = "기준 원달러 환율"
CURRENCY_SIGN = "원"
GOLD_PRICE_CLASS = "no_today"
RATE_TABLE_CLASS = "tbl_exchange"

SCORE_LIMIT = 1e9

FieldParser = Callable[[Column], Column]


class DedupStrategy(Enum):
    """Which record to keep when a run fetches several for the same series and day."""

    LAST_LANDED = "the last record of the last response"
    FIRST_LANDED = "the first record of the first response"
    LATEST_OF_FIRST_RESPONSE = "the record with the latest time in the first response"


@dataclass(frozen=True)
class Feed:
    """Parsing and deduplication rules for a provider feed.

    ``records`` extracts an array of unvalidated records from a JSON document or HTML page. Each has
    the string fields ``time`` and ``value``, parsed by ``read_date`` and ``read_value``.
    """

    records: FieldParser
    read_date: FieldParser
    read_value: FieldParser = parse_number
    is_json: bool = True
    winner: DedupStrategy = DedupStrategy.LAST_LANDED


class JsonPaths(NamedTuple):
    """JSON paths to a response's ``records`` array and to each record's ``time`` and ``value``.

    For a single-value response, set only ``value``.
    """

    records: str | None = None
    time: str | None = None
    value: str = "$"

    def __call__(self, document: Column) -> Column:
        def extract_record(item: Column) -> Column:
            return _record_struct(
                *(try_variant_get(item, path, "string") for path in self[1:])
            )

        if self.records is None:
            return _single_record_array(json_path(document, self.value))
        return transform(
            json_path(document, self.records, "array<variant>"), extract_record
        )


def is_gold_market_closed(document: Column) -> Column:
    """Check whether a ``gold_daily`` response has the empty list the exchange sends when closed."""
    prices = json_path(document, "$.result.output", "array<variant>")
    return is_valid_json(document) & array_size(prices).eqNullSafe(0)


def _record_struct(time: Column, value: Column) -> Column:
    return struct(time.alias("time"), value.alias("value"))


def _single_record_array(value: Column) -> Column:
    return array(_record_struct(lit(None).cast("string"), value))


def _extract_rate_table(page: Column) -> Column:
    table = html.first_element(page, "table", RATE_TABLE_CLASS)
    rows = transform(html.elements(table, "tr"), lambda row: html.elements(row, "td"))
    return transform(
        F.filter(rows, lambda cells: size(cells) > 0),
        lambda cells: _record_struct(
            *(html.element_text(get(cells, index)) for index in (0, 1))
        ),
    )


def _extract_spot_rate(page: Column) -> Column:
    text = html.element_text(html.labelled_cell(page, SPOT_RATE_HEADING))
    return _single_record_array(F.replace(text, lit(CURRENCY_SIGN)))


def _extract_gold_price(page: Column) -> Column:
    text = html.element_text(html.first_element(page, "p", GOLD_PRICE_CLASS))
    return _single_record_array(first_number_text(text))


def _parse_epoch_millis(time: Column) -> Column:
    return dates.parse_epoch_day(time, dates.MILLIS_PER_DAY)


def _parse_epoch_seconds(time: Column) -> Column:
    return dates.parse_epoch_day(time, dates.SECONDS_PER_DAY)


def _get_request_date(_: Column) -> Column:
    return col("request_date")


def _get_fetch_date(_: Column) -> Column:
    return dates.utc_day(col("fetched_at"))


FEEDS = {
    "stock_sentiment": Feed(
        JsonPaths("$.sentiment_historical.data", "$.x", "$.y"),
        _parse_epoch_millis,
        partial(parse_number, low=-SCORE_LIMIT, high=SCORE_LIMIT),
        winner=DedupStrategy.LATEST_OF_FIRST_RESPONSE,
    ),
    "crypto_sentiment": Feed(
        JsonPaths("$.data", "$.timestamp", "$.value"),
        _parse_epoch_seconds,
        parse_whole_number,
    ),
    "kline": Feed(
        JsonPaths("$", "$[0]", "$[4]"),
        _parse_epoch_millis,
        winner=DedupStrategy.FIRST_LANDED,
    ),
    "market_chart": Feed(JsonPaths("$.prices", "$[0]", "$[1]"), _parse_epoch_millis),
    "local_candle": Feed(
        JsonPaths("$", "$.candle_date_time_utc", "$.trade_price"), dates.parse_date
    ),
    "gold_daily": Feed(
        JsonPaths(value="$.result.output[0].end_pr"),
        _get_request_date,
        parse_localized_number,
    ),
    "local_ticker": Feed(JsonPaths(value="$[0].trade_price"), _get_fetch_date),
    "foreign_ticker": Feed(JsonPaths(value="$.price"), _get_fetch_date),
    "fx_table": Feed(
        _extract_rate_table,
        dates.parse_dotted_date,
        parse_localized_number,
        is_json=False,
    ),
    "fx_spot": Feed(
        _extract_spot_rate, _get_fetch_date, parse_localized_number, is_json=False
    ),
    "gold_spot": Feed(
        _extract_gold_price, _get_fetch_date, parse_localized_number, is_json=False
    ),
}


def override_feed_paths(overrides: Mapping[str, JsonPaths]) -> dict[str, Feed]:
    """Return a copy of ``FEEDS`` with the JSON paths of the given feeds overridden."""
    if unknown := [
        name for name in overrides if name not in FEEDS or not FEEDS[name].is_json
    ]:
        raise ValueError(f"no JSON feed is called {' or '.join(unknown)}")
    return FEEDS | {
        name: replace(FEEDS[name], records=paths) for name, paths in overrides.items()
    }


def get_feeds_by_dedup_strategy(strategy: DedupStrategy) -> list[str]:
    """Return the names of the feeds that use the given deduplication strategy."""
    return [name for name, feed in FEEDS.items() if feed.winner is strategy]
