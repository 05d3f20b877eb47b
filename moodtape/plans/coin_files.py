"""Jobs that edit the boards' published coin files: two schema migrations and the daily upsert.

Each job operates on stored copies. It ingests new or changed files, reports boards whose file is
missing, and writes a new revision only for the files it modifies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    posexplode,
    regexp_extract_all,
    transform,
    when,
)

from moodtape.execution import run_concurrently
from moodtape.functions.numbers import parse_number
from moodtape.operators import csv_edits
from moodtape.operators.dedupe import keep_last
from moodtape.operators.runs import DAILY
from moodtape.plans.board_tables import COIN
from moodtape.plans.consolidation import COIN_FILE, write_missing_files_report
from moodtape.plans.landed import LandedRuns
from moodtape.session import resolve_store_dir
from moodtape.sinks.file_store import FileStore
from moodtape.sources import csv_text
from moodtape.sources.csv_text import SITE_FOLDER
from moodtape.sources.tables import read_table

# Mapping from legacy to short column names, and the column order of a migrated file.
SHORT_NAMES = {
    "price_btc_price": "btc",
    "price_eth_price": "eth",
    "price_sol_price": "sol",
    "price_xrp_price": "xrp",
    "sentiment_value": "crypto_sentiment_value",
}
MIGRATED_COLUMNS = ("date", "crypto_sentiment_value", "btc", "eth", "sol", "xrp")


def migrate_coin_schema(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rename and reorder the columns of legacy coin files, and return the lines of all files.

    Columns not in ``MIGRATED_COLUMNS`` are dropped from migrated files.
    """
    migration = csv_edits.rename_and_reorder(SHORT_NAMES, MIGRATED_COLUMNS)
    return _migrate(
        _open_coin_file_store(spark, data_dir, store_dir),
        migration,
        "short column names",
    )


def drop_coin_classification(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Drop ``classification`` from coin files that have it, and return the lines of all files."""
    migration = csv_edits.drop_columns("classification")
    return _migrate(
        _open_coin_file_store(spark, data_dir, store_dir),
        migration,
        "drop classification",
    )


def coin_file_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the latest daily run's row into each coin file, and return the cells of all files."""
    store = _open_coin_file_store(spark, data_dir, store_dir)
    run_id = LandedRuns(spark, data_dir, (DAILY,)).last_run_id()
    if run_id is not None:
        landed = LandedRuns(spark, data_dir, after=run_id - 1, through=run_id)
        run_dates = landed.runs.select("run_id", col("run_day").alias("date"))
        incoming_df = (
            COIN.fetch(landed)
            .join(run_dates, ["run_id", "date"], "semi")
            .drop("run_id")
        )
        store.put(
            csv_edits.upsert_csv_files(store.read(), incoming_df), f"run {run_id}"
        )

    cell_key = ["board_id", "date", "column_name"]
    # Repartition while each file is still a single row, to avoid shuffling the exploded cells.
    cells = csv_text.read_cells(store.read().repartition("file_id")).filter(
        "column_name != 'date'"
    )
    return (
        keep_last(cells, ["file_id", *cell_key], ["line_no"])
        .withColumn("value", parse_number(col("cell")))
        .select(
            *cell_key,
            "value",
            when(col("value").isNull(), col("cell")).alias("other_text"),
        )
    )


def _open_coin_file_store(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> FileStore:
    root = resolve_store_dir(spark, store_dir)
    files = read_table(spark, data_dir, "csv_files")
    store = FileStore(spark, f"{root}/coin_files")
    file_names = [COIN_FILE]
    run_concurrently(
        spark,
        {
            "copy": lambda: store.take_in(
                csv_text.filter_files_by_name(files, SITE_FOLDER, file_names)
            ),
            "report": lambda: write_missing_files_report(
                files, SITE_FOLDER, file_names, f"{root}/absent/coin_files"
            ),
        },
    )
    return store


def _migrate(
    store: FileStore, migration: csv_edits.Migration, migration_name: str
) -> DataFrame:
    store.put(csv_edits.migrate_files(store.read(), migration), migration_name)

    text = col("file_text")
    written_by = col("written_by")
    # Edited files are already normalized. Preserve all their lines, even those an edit left empty.
    raw_lines = regexp_extract_all(text, lit("([^\n]*+)\n"), 1)
    normalized_lines = transform(
        csv_text.split_lines(text),
        lambda line: csv_edits.select_cells(line, col("indexes")),
    )
    lines = when(written_by.isNull(), normalized_lines).otherwise(raw_lines)
    return (
        store.read()
        .withColumn(
            "indexes", csv_edits.unchanged(csv_text.parse_header(text))["index"]
        )
        .select(
            "board_id",
            posexplode(lines).alias("line_no", "line_text"),
            written_by.eqNullSafe(migration_name).alias("rewritten"),
        )
    )
