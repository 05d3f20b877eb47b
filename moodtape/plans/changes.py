"""Change data feed that records each collection run's changes to the five board tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from moodtape.execution import run_concurrently, working_tables
from moodtape.operators.dedupe import keep_last
from moodtape.operators.runs import (
    FULL,
    REMOVED,
    compute_row_changes,
    select_rows_to_write,
)
from moodtape.plans.board_tables import (
    BOARD_DAY_KEY,
    BOARD_TABLES,
    BoardTable,
    get_required_feeds,
)
from moodtape.plans.landed import PayloadDecoder, LandedRuns
from moodtape.plans.passes import apply_new_runs
from moodtape.session import resolve_store_dir
from moodtape.sinks.table import StoredTable

_CHANGE_SCHEMA = (
    "run_id bigint, change_type string, changed_columns string, erased_cells int"
)


def collection_change_feed(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Log the rows that each run inserts, updates or deletes in the five board tables.

    The log identifies which boards need republishing and which values a run erased. Each table has
    its own log under ``changes``, which includes each row's new values. The log therefore serves as
    its own state, and the job resumes incrementally without reading the collected tables.
    """
    root = f"{resolve_store_dir(spark, store_dir)}/changes"
    change_logs = {
        table: StoredTable(
            spark,
            f"{root}/{table.name}",
            f"{table.schema}, {_CHANGE_SCHEMA}",
            BOARD_DAY_KEY,
        )
        for table in BOARD_TABLES
    }

    def append_changes(
        table: BoardTable, landed: LandedRuns, stored_boards: DataFrame | None
    ) -> DataFrame:
        change_log, existing_df = change_logs[table], None
        incoming_df = select_rows_to_write(
            table.fetch(landed), landed.runs, table.overlap_days, stored_boards
        )
        if not change_log.is_empty:
            incoming_df = materialize(incoming_df)
            months = (
                None if landed.run_ids(FULL) else change_log.periods_of(incoming_df)
            )
            latest_changes = keep_last(
                change_log.read(months), BOARD_DAY_KEY, ["run_id"]
            )
            existing_df = latest_changes.filter(col("change_type") != REMOVED)
        change_log.append(
            compute_row_changes(incoming_df, table.cell_names, existing_df),
            landed.through,
        )
        return incoming_df

    with working_tables(spark) as materialize:
        landed = LandedRuns(
            spark,
            data_dir,
            decoder=PayloadDecoder(get_required_feeds(BOARD_TABLES), materialize),
        )
        steps = {
            table.name: partial(
                apply_new_runs,
                table,
                change_log,
                landed,
                partial(append_changes, table),
            )
            for table, change_log in change_logs.items()
        }
        run_concurrently(spark, steps)

    def read_changes(table: BoardTable) -> DataFrame:
        table_name = lit(table.name).alias("table_name")
        metadata_columns = ("change_type", "changed_columns", "erased_cells")
        return (
            change_logs[table]
            .read()
            .select("run_id", "board_id", table_name, "date", *metadata_columns)
        )

    return reduce(DataFrame.union, map(read_changes, change_logs))
