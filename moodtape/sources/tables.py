"""Landing tables. Each is a ``<table>.parquet`` file or directory, optionally partitioned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtape.session import resolve_hadoop_path
from moodtape.sizing import repartition_small_scan

# A board displays one series per slot, referenced by the ``<slot>_id`` column of the boards table.
SLOTS = (
    "nasdaq",
    "sp500",
    "sentiment",
    "vix",
    "crypto_sentiment",
    "bitcoin",
    "ethereum",
    "solana",
    "ripple",
    "local_coin",
    "local_gold",
    "gold",
    "fx",
)

SCHEMAS = {
    "collection_runs": "run_id bigint, run_mode string, started_at timestamp",
    "market_holidays": "calendar string, holiday_date date, holiday_name string",
    "series_catalog": (
        "series_id bigint, series_code string, kind string, symbol string, calendar string"
    ),
    "boards": (
        "board_id bigint, title string, "
        + "".join(f"{slot}_id bigint, " for slot in SLOTS)
        + "chart_period string, hidden_series array<string>"
    ),
    "raw_payloads": (
        "payload_id bigint, feed string, series_id bigint, run_id bigint, page_no int, "
        "request_date date, fetched_at timestamp, http_status int, body string"
    ),
    "market_bars": (
        "bar_id bigint, series_id bigint, run_id bigint, bar_date date, close_price double"
    ),
    "observations": (
        "obs_id bigint, series_id bigint, obs_date date, obs_value double, origin string, "
        "loaded_at timestamp"
    ),
    "ticks": (
        "tick_id bigint, series_id bigint, quoted_at timestamp, received_at timestamp, price double"
    ),
    "csv_files": (
        "file_id bigint, board_id bigint, folder string, file_name string, file_text string"
    ),
}

# Tables containing raw text to parse, mapped to their repartition key.
_TEXT_TABLES = {"raw_payloads": "payload_id", "csv_files": "file_id"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return (
        repartition_small_scan(df, _TEXT_TABLES[name]) if name in _TEXT_TABLES else df
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landing table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{name}.parquet"
    hadoop_path, file_system = resolve_hadoop_path(spark, path)
    if file_system.isFile(hadoop_path):
        # The file source rejects a path to a single file but accepts a glob that matches one.
        path = f"{data_dir}/{{{name}.parquet}}"
    return reader.parquet(path)
