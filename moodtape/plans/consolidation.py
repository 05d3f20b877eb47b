"""Jobs that merge, import and compare the legacy collector's CSV files."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, lit, max_by, struct, when

from moodtape.execution import run_concurrently
from moodtape.functions.evaluation import pushdown_barrier
from moodtape.functions.lookup import lookup
from moodtape.functions.numbers import parse_number, parse_whole_number
from moodtape.session import resolve_store_dir
from moodtape.sinks.csv_export import CsvExport
from moodtape.sinks.table import StoredTable
from moodtape.sources import csv_text
from moodtape.sources.csv_text import BACKUP_FOLDER, DATA_FOLDER, SITE_FOLDER
from moodtape.sources.tables import read_table


class SourceField(NamedTuple):
    """Source file, header and parser for a column of a consolidated table."""

    file_name: str
    header: str
    read: Callable[[Column], Column] = parse_number


# Source file and header for each column of the two consolidated tables, in output order.
COIN_FIELDS = {
    "btc": SourceField("btc_price.csv", "price"),
    "crypto_sentiment": SourceField(
        "crypto_sentiment.csv", "sentiment_value", parse_whole_number
    ),
    "classification": SourceField(
        "crypto_sentiment.csv", "classification", lambda text: text
    ),
    "eth": SourceField("eth_price.csv", "price"),
    "sol": SourceField("sol_price.csv", "price"),
    "xrp": SourceField("xrp_price.csv", "price"),
}

STOCK_FIELDS = {
    "nasdaq": SourceField("nasdaq_index.csv", "close_price"),
    "sp500": SourceField("sp500_index.csv", "close_price"),
    "sentiment": SourceField("stock_sentiment.csv", "sentiment_value"),
}

# Each coin series' dedicated file, and its historical column aliases in the wide coin file.
SERIES_FILES = {
    "bitcoin": COIN_FIELDS["btc"],
    "ethereum": COIN_FIELDS["eth"],
    "solana": COIN_FIELDS["sol"],
    "ripple": COIN_FIELDS["xrp"],
    "crypto_sentiment": COIN_FIELDS["crypto_sentiment"],
}
COIN_FILE = "coin.csv"
COIN_COLUMN_ALIASES = {
    "bitcoin": ("bitcoin", "btc", "price_btc_price"),
    "ethereum": ("ethereum", "eth", "price_eth_price"),
    "solana": ("solana", "sol", "price_sol_price"),
    "ripple": ("ripple", "xrp", "price_xrp_price"),
    "crypto_sentiment": (
        "crypto_sentiment",
        "crypto_sentiment_value",
        "sentiment_value",
    ),
}

FOLDER_PRIORITY = {SITE_FOLDER: 2, DATA_FOLDER: 1}

_IMPORT_KEY = ["board_id", "series", "date"]
_IMPORT_ORDER = ["import_no", "trust", "file_id", "line_no", "column_no"]
_IMPORT_SCHEMA = (
    "board_id bigint, series string, date date, value double, file_id bigint, "
    "line_no int, column_no int, trust int, import_no int"
)


def consolidate_coins(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    fields: Mapping[str, SourceField] = COIN_FIELDS,
) -> DataFrame:
    """Merge each board's four coin price files and its crypto sentiment into one CSV table."""
    return _consolidate(spark, data_dir, store_dir, "consolidated_coin", fields)


def consolidate_stocks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    fields: Mapping[str, SourceField] = STOCK_FIELDS,
) -> DataFrame:
    """Merge each board's two index files and its stock sentiment into one CSV table."""
    return _consolidate(spark, data_dir, store_dir, "consolidated_stock", fields)


def merge_files(files: DataFrame, fields: Mapping[str, SourceField]) -> DataFrame:
    """Merge files into one row per board and date, using each file's last line for that date.

    A single aggregation both deduplicates each file and outer-joins them all.
    """
    headers = {field.header: field.header for field in fields.values()}
    file_name = col("file_name")
    line_order = struct("file_id", "line_no")
    agg_exprs = [
        parse(max_by(header, when(file_name == source_file, line_order))).alias(name)
        for name, (source_file, header, parse) in fields.items()
    ]
    return (
        csv_text.read_columns(files, headers)
        .groupBy("board_id", "date")
        .agg(*agg_exprs)
    )


def write_missing_files_report(
    files: DataFrame, folder: str, file_names: list[str], path: str
) -> None:
    """Write a report to ``path`` listing which of ``file_names`` each board is missing."""
    schema = "board_id bigint, folder string, file_name string"
    report = StoredTable(
        files.sparkSession, path, schema, ["board_id", "file_name"], period=None
    )
    report.rewrite(csv_text.find_missing_files(files, folder, file_names))


def lenient_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every file's cells as strings, regardless of header, dropping lines without a date."""
    cells = csv_text.read_cells(
        read_table(spark, data_dir, "csv_files"), typed_dates=False
    )
    return cells.select("file_id", "line_no", "column_name", "cell")


def csv_history_import(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Import coin history from all file layouts into a long table with canonical series names.

    Conflicts are resolved by folder priority (published, then working, then any other), followed by
    the last file, line and column. Each import is an upsert that overwrites the dates it contains.
    """
    series_by_source = {
        f"{field.file_name}:{field.header}": name
        for name, field in SERIES_FILES.items()
    }
    for name, aliases in COIN_COLUMN_ALIASES.items():
        series_by_source |= {f"{COIN_FILE}:{alias}": name for alias in aliases}
    file_names = [COIN_FILE, *(field.file_name for field in SERIES_FILES.values())]

    path = f"{resolve_store_dir(spark, store_dir)}/imported_history"
    history = StoredTable(spark, path, _IMPORT_SCHEMA, _IMPORT_KEY)
    files = read_table(spark, data_dir, "csv_files").filter(
        col("file_name").isin(file_names)
    )
    candidates = csv_text.read_cells(files).select(
        "*",
        pushdown_barrier(
            series=lookup(concat_ws(":", "file_name", "column_name"), series_by_source),
            value=parse_number(col("cell")),
        ),
        lookup(col("folder"), FOLDER_PRIORITY, default=0).alias("trust"),
        lit(history.version + 1).alias("import_no"),
    )
    history.upsert(
        candidates.filter("series IS NOT NULL AND value IS NOT NULL"), _IMPORT_ORDER
    )
    return history.read().select(*_IMPORT_KEY, "value", "file_id")


def backup_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each price file with its backup and return the added, removed and revised dates."""
    files = read_table(spark, data_dir, "csv_files")
    folder = col("folder")
    line_order = struct("file_id", "line_no")
    file_key = ["board_id", "file_name"]
    backup_keys = files.filter(folder == BACKUP_FOLDER).select(*file_key)
    files_to_compare = files.filter(folder.isin(BACKUP_FOLDER, DATA_FOLDER)).join(
        backup_keys, file_key, "semi"
    )

    old_line = when(folder == BACKUP_FOLDER, line_order)
    new_line = when(folder == DATA_FOLDER, line_order)
    old_price = max_by("price", old_line)
    new_price = max_by("price", new_line)
    change_type = (
        when(count(old_line) == 0, "added")
        .when(count(new_line) == 0, "removed")
        .when(~old_price.eqNullSafe(new_price), "revised")
    )
    return (
        csv_text.read_columns(files_to_compare, {"price": "price"})
        .withColumn("price", parse_number(col("price")))
        .groupBy(*file_key, "date")
        .agg(
            change_type.alias("change_type"),
            old_price.alias("old_price"),
            new_price.alias("new_price"),
        )
        .filter("change_type IS NOT NULL")
    )


def _consolidate(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    table_name: str,
    fields: Mapping[str, SourceField],
) -> DataFrame:
    root = resolve_store_dir(spark, store_dir)
    files = read_table(spark, data_dir, "csv_files")
    file_names = sorted({field.file_name for field in fields.values()})
    merged_df = merge_files(
        csv_text.filter_files_by_name(files, DATA_FOLDER, file_names), fields
    )
    csv_export = CsvExport(spark, f"{root}/exports/{table_name}")
    run_concurrently(
        spark,
        {
            "export": lambda: csv_export.write(merged_df, "board_id"),
            "report": lambda: write_missing_files_report(
                files, DATA_FOLDER, file_names, f"{root}/absent/{table_name}"
            ),
        },
    )
    return csv_export.read(merged_df.schema)
