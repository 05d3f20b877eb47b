"""Publish the collected tables as the CSV files that each board's dashboard loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from moodtape.operators.csv_edits import render_csv_files
from moodtape.operators.runs import DAILY
from moodtape.plans.board_tables import BOARD_TABLES
from moodtape.plans.collection import collect, open_table
from moodtape.session import resolve_store_dir
from moodtape.sinks.file_tree import write_file_tree
from moodtape.sinks.table import StoredTable
from moodtape.sources.csv_text import FILE_KEY, SITE_FOLDER, with_file_ids
from moodtape.sources.tables import SCHEMAS, read_table


def site_publish(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply pending runs, then publish each board's five dashboard files.

    The files of all changed tables are replaced in one atomic commit, so a dashboard never mixes
    old and new files. A board gets no file for a table in which it has no rows. Returns a
    ``csv_files`` table, ready for :mod:`moodtape.plans.dashboard` and for ``write_file_tree``.
    """
    root = resolve_store_dir(spark, store_dir)
    collect(spark, data_dir, root, DAILY, export=False)
    return render_site(spark, root)


def render_site(spark: SparkSession, store_dir: str) -> DataFrame:
    """Refresh and return the stored tables' dashboard files. Unchanged tables aren't read."""
    file_names = [table.file_name for table in BOARD_TABLES]
    partition_expr = array_position(lit(file_names), col("file_name"))
    site_table = StoredTable(
        spark, f"{store_dir}/site_files", SCHEMAS["csv_files"], FILE_KEY, partition_expr
    )
    source_tables = {
        table.file_name: open_table(spark, store_dir, table) for table in BOARD_TABLES
    }
    stale_names = [
        name
        for name in file_names
        if site_table.notes.get(name) != source_tables[name].content_id
    ]
    if stale_names:
        file_dfs = (
            render_csv_files(source_tables[name].read()).withColumn(
                "file_name", lit(name)
            )
            for name in stale_names
        )
        rendered_df = reduce(DataFrame.union, file_dfs).withColumn(
            "folder", lit(SITE_FOLDER)
        )
        site_table.notes |= {
            name: source_tables[name].content_id for name in stale_names
        }
        site_table.rewrite(
            with_file_ids(rendered_df),
            [file_names.index(name) + 1 for name in stale_names],
        )
    return site_table.read()


def csv_tree_export(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export the ``csv_files`` table as individual files under ``files`` and report on each.

    A dashboard or script can then fetch them as ``<board_id>/<folder>/<file_name>``.
    """
    root = f"{resolve_store_dir(spark, store_dir)}/files"
    return write_file_tree(read_table(spark, data_dir, "csv_files"), root)
