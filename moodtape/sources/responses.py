"""Decode raw provider responses into typed records and rejected rows.

Any set of feeds is decoded in a single scan, and each response body is parsed only once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exists, lit, posexplode_outer, when

from moodtape.functions.evaluation import pushdown_barrier
from moodtape.functions.json import is_valid_json, parse_document
from moodtape.functions.text import is_blank
from moodtape.sources.feeds import (
    FEEDS,
    Feed,
    FieldParser,
    DedupStrategy,
    get_feeds_by_dedup_strategy,
)

HTTP_OK = 200

RECORD_KEY = ("payload_id", "position", "feed", "series_id", "run_id")

_RESPONSE_COLUMNS = (
    "payload_id",
    "feed",
    "series_id",
    "run_id",
    "request_date",
    "fetched_at",
)


def valid_records(
    payloads: DataFrame,
    feed_names: Collection[str],
    feed_registry: Mapping[str, Feed] = FEEDS,
) -> DataFrame:
    """Return one row per valid record in the given feeds, with ``date`` and unrounded ``value``.

    ``position`` is the record's one-based index in its response, counting invalid records. ``time``
    orders records within a day for feeds that deduplicate by time, and is null for other feeds.
    """
    feed, record = col("feed"), col("record")
    feeds = {name: feed_registry[name] for name in feed_names}
    is_time_ordered = feed.isin(
        get_feeds_by_dedup_strategy(DedupStrategy.LATEST_OF_FIRST_RESPONSE)
    )
    time = when(is_time_ordered, record["time"].try_cast("double"))
    return (
        with_documents(payloads.filter(feed.isin(*feeds) & _is_successful()))
        .select(*_RESPONSE_COLUMNS, _explode_records(_extract_records(feeds)))
        .withColumn("position", col("index") + 1)
        .select(
            *RECORD_KEY, pushdown_barrier(**_parse_record(record, feeds), time=time)
        )
        .filter("date IS NOT NULL AND value IS NOT NULL")
    )


def validate_records(payloads: DataFrame) -> DataFrame:
    """Return all records with a rejection ``reason``, which is null for valid records.

    A response with no valid records is rejected as a whole, as a single row at position 0.
    """
    records, error = col("records"), col("fault")
    first_error = (
        when(_any_valid(records, FEEDS), None)
        .when(~_is_successful(), "http_error")
        .when(is_blank(col("body")), "blank_body")
        .when(_is_json_feed() & ~is_valid_json(col("document")), "bad_json")
        .otherwise("no_records")
    )
    is_invalid = col("date").isNull() | col("value").isNull()
    return (
        with_documents(payloads)
        .withColumn("records", _extract_records(FEEDS))
        .withColumn("fault", first_error)
        .select(
            *_RESPONSE_COLUMNS, error, _explode_records(when(error.isNull(), records))
        )
        .withColumn("position", coalesce(col("index") + 1, lit(0)))
        .select(
            *RECORD_KEY, error, pushdown_barrier(**_parse_record(col("record"), FEEDS))
        )
        .withColumn("reason", coalesce(error, when(is_invalid, "bad_record")))
        .drop("fault")
    )


def with_documents(payloads: DataFrame) -> DataFrame:
    """Add a ``document`` column with the parsed body of each successful JSON feed response."""
    should_parse = _is_successful() & _is_json_feed()
    return payloads.withColumn(
        "document", when(should_parse, parse_document(col("body")))
    )


def has_valid_record(feed_names: Collection[str]) -> Column:
    """Check whether a response from one of the given feeds has at least one valid record.

    Expects the ``document`` column added by :func:`with_documents`.
    """
    feeds = {name: FEEDS[name] for name in feed_names}
    return _any_valid(_extract_records(feeds), feeds).eqNullSafe(True)


def _is_successful() -> Column:
    return col("http_status").eqNullSafe(HTTP_OK)


def _is_json_feed() -> Column:
    return col("feed").isin([name for name, feed in FEEDS.items() if feed.is_json])


def _extract_records(feeds: Mapping[str, Feed]) -> Column:
    """Extract raw string records, or null for a failed request, malformed JSON or unlisted feed."""
    feed = col("feed")
    body = col("body")
    document = col("document")
    feed_branches = [
        (
            when(
                (feed == name) & is_valid_json(document), feeds[name].records(document)
            )
            if feeds[name].is_json
            else when((feed == name) & _is_successful(), feeds[name].records(body))
        )
        for name in feeds
    ]
    return coalesce(*feed_branches)


def _parse_record(record: Column, feeds: Mapping[str, Feed]) -> dict[str, Column]:
    date = _parse_by_feed(
        record["time"], {name: feeds[name].read_date for name in feeds}
    )
    value = _parse_by_feed(
        record["value"], {name: feeds[name].read_value for name in feeds}
    )
    return {"date": date, "value": value.cast("double")}


def _parse_by_feed(text: Column, parsers: Mapping[str, FieldParser]) -> Column:
    """Apply the parser for each row's feed, using one branch per distinct parser."""
    feeds_by_parser = defaultdict(list)
    for name, parser in parsers.items():
        feeds_by_parser[parser].append(name)
    feed = col("feed")
    return coalesce(
        *(
            when(feed.isin(names), parse(text))
            for parse, names in feeds_by_parser.items()
        )
    )


def _any_valid(records: Column, feeds: Mapping[str, Feed]) -> Column:
    def is_valid(record: Column) -> Column:
        parsed = _parse_record(record, feeds)
        return parsed["date"].isNotNull() & parsed["value"].isNotNull()

    return exists(records, is_valid)


def _explode_records(records: Column) -> Column:
    # An inner explode can make Catalyst add a size filter that decodes every body again.
    return posexplode_outer(records).alias("index", "record")
