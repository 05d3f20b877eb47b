"""Migration from a legacy collector, whose files hold history that exists nowhere else."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, try_element_at

from moodtape.execution import SharedTables, run_concurrently, shared_tables
from moodtape.functions.numbers import parse_number
from moodtape.operators.dedupe import keep_last
from moodtape.operators.runs import DAILY
from moodtape.plans.board_tables import BOARD_DAY_KEY, BOARD_TABLES, BoardTable
from moodtape.plans.collection import collect, open_table, seed_table
from moodtape.plans.consolidation import COIN_COLUMN_ALIASES
from moodtape.session import resolve_store_dir
from moodtape.sources import csv_text
from moodtape.sources.feeds import JsonPaths
from moodtape.sources.tables import read_table

ColumnAliases = Mapping[str, Sequence[str]]


def collect_from_site_history(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    file_names: Mapping[str, str] | None = None,
    spellings: Mapping[str, ColumnAliases] | None = None,
    field_paths: Mapping[str, JsonPaths] | None = None,
) -> DataFrame:
    """Seed the five tables from the published files, apply daily runs, and unpivot the result.

    Full runs are skipped because they would overwrite past spot quotes, which can't be refetched.
    Each table is seeded once; after that the job only applies new runs.

    To override the library's defaults, ``file_names`` sets a table's file name, ``spellings`` sets
    the header aliases for its columns, and ``field_paths`` sets the field paths for JSON feeds.
    """
    root = resolve_store_dir(spark, store_dir)
    boards_df = read_table(spark, data_dir, "boards")
    files_df = read_table(spark, data_dir, "csv_files").join(
        boards_df, "board_id", "semi"
    )
    file_name_by_table = {
        table: (file_names or {}).get(table.name, table.file_name)
        for table in BOARD_TABLES
    }
    site_file_names = list(file_name_by_table.values())
    site_files_df = csv_text.filter_files_by_name(
        files_df, csv_text.SITE_FOLDER, site_file_names
    ).withColumn("name_no", array_position(lit(site_file_names), col("file_name")))

    def migrate_table(table: BoardTable, shared: SharedTables) -> None:
        # One shared scan partitions the files for all tables. Existing tables skip it.
        table_exists = open_table(spark, root, table).version > 0
        source_df = (
            site_files_df
            if table_exists
            else shared.get("site_files", site_files_df, "name_no")
        )
        table_files_df = source_df.filter(
            col("name_no") == site_file_names.index(file_name_by_table[table]) + 1
        )
        column_aliases = {
            **COIN_COLUMN_ALIASES,
            **(spellings or {}).get(table.name, {}),
        }
        seed_table(
            spark,
            root,
            table,
            parse_csv_history(table_files_df, table.cell_names, column_aliases),
        )

    with shared_tables(spark) as shared:
        steps = {
            table.name: partial(migrate_table, table, shared) for table in BOARD_TABLES
        }
        run_concurrently(spark, steps)
    tables = collect(
        spark, data_dir, root, DAILY, export=False, field_paths=field_paths
    )
    key_cols = ["board_id", "table_name", "date"]
    unpivoted_dfs = (
        df.withColumn("table_name", lit(name)).unpivot(
            key_cols, None, "column_name", "value"
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, unpivoted_dfs)


def parse_csv_history(
    files_df: DataFrame, columns: Sequence[str], spellings: ColumnAliases
) -> DataFrame:
    """Parse numbers from each board's latest file, keeping the last line per date even if empty.

    If several headers map to the same column, the rightmost is used.
    """

    def resolve_header(column: str) -> Column:
        matching_headers = F.filter(
            "header", lambda name: name.isin(*spellings.get(column, [column]))
        )
        return try_element_at(matching_headers, lit(-1))

    latest_df = keep_last(
        files_df.select("board_id", "file_id", "file_text"), ["board_id"], ["file_id"]
    )
    lines_df = csv_text.read_columns(
        latest_df, {column: resolve_header(column) for column in columns}
    )
    parsed_df = lines_df.withColumns(
        {column: parse_number(col(column)) for column in columns}
    )
    return keep_last(parsed_df, BOARD_DAY_KEY, ["line_no"]).select(
        *BOARD_DAY_KEY, *columns
    )
