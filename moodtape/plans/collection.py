"""Collection job that applies landed runs to the five stored board tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit

from moodtape.execution import (
    Materializer,
    run_concurrently,
    shared_tables,
    working_tables,
)
from moodtape.operators.fetches import FALLBACK_COIN_FEED
from moodtape.operators.runs import DAILY, FULL, compute_net_changes
from moodtape.plans import board_tables
from moodtape.plans.board_tables import (
    BOARD_DAY_KEY,
    BOARD_TABLES,
    BoardTable,
    get_required_feeds,
)
from moodtape.plans.landed import PayloadDecoder, LandedRuns
from moodtape.plans.passes import apply_new_runs, reset_run_progress
from moodtape.session import resolve_store_dir
from moodtape.sinks.commits import CommitLog
from moodtape.sinks.csv_export import CsvExport
from moodtape.sinks.table import StoredTable
from moodtape.sources.feeds import JsonPaths, override_feed_paths
from moodtape.sources.tables import read_table


def collect(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    mode: str = FULL,
    tables: Sequence[BoardTable] = BOARD_TABLES,
    *,
    after_run: int | None = None,
    through_run: int | None = None,
    export: bool = True,
    field_paths: Mapping[str, JsonPaths] | None = None,
) -> dict[str, DataFrame]:
    """Update the tables under ``store_dir`` and return their contents, keyed by table name.

    ``full`` mode rebuilds each board from its latest non-empty full run after ``after_run``.
    ``daily`` mode applies every unprocessed run, including one that had only partially landed last
    time and any that a rebuild skipped. Both modes stop at ``through_run``, and boards with no
    fetched data retain their existing rows. With ``export``, each changed table is also written as
    CSV under ``exports``. ``field_paths`` overrides the default JSON paths used to parse a feed's
    responses.

    Each table is committed independently, together with its last applied run. If some tables fail,
    the others still finish before :class:`~moodtape.execution.StepsFailedError` is raised, and the
    job is safe to rerun.
    """
    if mode not in (FULL, DAILY):
        raise ValueError(f"mode must be {FULL!r} or {DAILY!r}, not {mode!r}")
    root = resolve_store_dir(spark, store_dir)
    results = {}

    def update_table(table: BoardTable, landed: LandedRuns, keep: Materializer) -> None:
        target = open_table(spark, root, table)
        apply_runs = partial(_apply_runs, table, target, keep)
        if len(tables) == 1 and all(map(landed.is_small, table.sources)):
            landed = replace(landed, decoder=None)
        if mode == DAILY:
            modes = (DAILY,) if target.notes.get("skips_full_runs") else (FULL, DAILY)
            apply_new_runs(table, target, replace(landed, modes=modes), apply_runs)
        elif (full_runs := replace(landed, modes=(FULL,), after=after_run)).run_ids():
            reset_run_progress(target)
            target.notes["skips_full_runs"] = False
            apply_runs(replace(full_runs, through=full_runs.last_run_id()), None)
        if export:
            csv_export = CsvExport(spark, f"{root}/exports/{table.name}")
            if csv_export.source_version != target.content_id:
                csv_export.write(target.read(), "board_id", target.content_id)
        results[table.name] = target.read()

    with working_tables(spark) as materialize, shared_tables(spark) as shared:
        layouts = override_feed_paths(field_paths or {})
        decoder = PayloadDecoder(get_required_feeds(tables), materialize)
        landed = LandedRuns(
            spark, data_dir, through=through_run, layouts=layouts, decoder=decoder
        )
        if len(tables) > 1:
            landed = replace(landed, shared=shared)
        steps = {
            table.name: partial(update_table, table, landed, materialize)
            for table in tables
        }
        run_concurrently(spark, steps)
    return {table.name: results[table.name] for table in tables}


def open_table(spark: SparkSession, root: str, table: BoardTable) -> StoredTable:
    """Open a stored board table. Seeded tables may contain fractional scores."""
    is_seeded = (
        CommitLog(spark, f"{root}/{table.name}").latest().notes.get("is_seeded", False)
    )
    return _open_stored_table(spark, root, table, is_seeded)


def seed_table(
    spark: SparkSession, root: str, table: BoardTable, history: DataFrame
) -> None:
    """Seed a new table with historical data. An existing table is never overwritten.

    Until the next rebuild, daily mode skips full runs because they would replace that history.
    """
    target = _open_stored_table(spark, root, table, is_seeded=True)
    if not target.version:
        target.notes |= {"is_seeded": True, "skips_full_runs": True}
        target.append(history)
    elif not target.notes.get("is_seeded"):
        raise ValueError(
            f"{target.path} was collected without seeding; seed a new store instead"
        )


def summarize_tables(boards: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, null count and date range for each board and table."""

    def count_nulls(name: str, df: DataFrame) -> DataFrame:
        null_flags = [
            df[column].isNull().cast("int")
            for column in df.columns
            if column not in BOARD_DAY_KEY
        ]
        return df.select(
            *BOARD_DAY_KEY,
            lit(name).alias("table_name"),
            sum(null_flags).alias("nulls"),
        )

    stats = (
        reduce(DataFrame.union, (count_nulls(name, df) for name, df in tables.items()))
        .groupBy("board_id", "table_name")
        .agg(
            count("*").alias("row_count"),
            F.sum("nulls").alias("null_cells"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    expected_keys = boards.select(
        "board_id", explode(lit(list(tables))).alias("table_name")
    )
    report = expected_keys.join(stats, ["board_id", "table_name"], "left")
    return report.fillna(0, ["row_count", "null_cells"])


def collect_all_full(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild all five tables from the full runs, export them, and return a summary."""
    tables = collect(spark, data_dir, store_dir)
    return summarize_tables(read_table(spark, data_dir, "boards"), tables)


def collect_all_daily(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply unprocessed runs to all five tables, export them, and return a summary."""
    tables = collect(spark, data_dir, store_dir, DAILY)
    return summarize_tables(read_table(spark, data_dir, "boards"), tables)


def stock_panel_full(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the stock table: two index closes and stock sentiment, aligned by date."""
    return _collect_table(spark, data_dir, store_dir, board_tables.STOCK, FULL)


def stock_panel_daily(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stock table. Each daily run upserts the row for its run date."""
    return _collect_table(spark, data_dir, store_dir, board_tables.STOCK, DAILY)


def coin_panel_full(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the coin table: crypto sentiment and four coins, each from its best source."""
    return _collect_table(spark, data_dir, store_dir, board_tables.COIN, FULL)


def coin_panel_daily(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Incrementally update the coin table. Each daily run upserts the row for its run date."""
    return _collect_table(spark, data_dir, store_dir, board_tables.COIN, DAILY)


def volatility_series_full(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the volatility table from non-missing closes, rounded to two decimal places."""
    return _collect_table(spark, data_dir, store_dir, board_tables.VOLATILITY, FULL)


def volatility_series_daily(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Incrementally update the volatility table, with a seven-day lookback for each daily run."""
    return _collect_table(spark, data_dir, store_dir, board_tables.VOLATILITY, DAILY)


def coin_premium_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the premium of the local over the foreign coin price, for dates with all legs."""
    return _collect_table(spark, data_dir, store_dir, board_tables.COIN_PREMIUM, FULL)


def coin_premium_snapshot(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert coin premiums from daily runs' spot quotes, using the latest run for each date."""
    return _collect_table(spark, data_dir, store_dir, board_tables.COIN_PREMIUM, DAILY)


def gold_premium_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the premium of the local gold price (per gram) over the foreign price (per ounce)."""
    return _collect_table(spark, data_dir, store_dir, board_tables.GOLD_PREMIUM, FULL)


def gold_premium_snapshot(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert gold premiums from each daily run's scraped quote and latest futures close."""
    return _collect_table(spark, data_dir, store_dir, board_tables.GOLD_PREMIUM, DAILY)


def _collect_table(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    table: BoardTable,
    mode: str,
) -> DataFrame:
    return collect(spark, data_dir, store_dir, mode, [table], export=False)[table.name]


def _open_stored_table(
    spark: SparkSession, root: str, table: BoardTable, is_seeded: bool
) -> StoredTable:
    schema = table.schema.replace(" int", " double") if is_seeded else table.schema
    return StoredTable(spark, f"{root}/{table.name}", schema, BOARD_DAY_KEY)


def _apply_runs(
    table: BoardTable,
    target: StoredTable,
    keep: Materializer,
    landed: LandedRuns,
    stored_boards: DataFrame | None,
) -> DataFrame:
    changes = _compute_pruned_changes(table, keep, landed, stored_boards)
    if target.is_empty:
        target.append(changes, landed.through)
        return changes
    changes = keep(changes)
    if landed.run_ids(FULL):
        # Rebuilding a board may delete rows from any month, so rewrite all partitions.
        rebuilt_boards = changes.filter("is_rebuilt").select("board_id").distinct()
        months = None
        existing_df = target.read().join(rebuilt_boards, "board_id", "anti")
    else:
        months = target.periods_of(changes)
        existing_df = target.read(months)
    unchanged_df = existing_df.join(changes, BOARD_DAY_KEY, "anti")
    target.rewrite(
        unchanged_df.unionByName(changes.drop("is_rebuilt")), months, landed.through
    )
    return changes


def _compute_pruned_changes(
    table: BoardTable,
    keep: Materializer,
    landed: LandedRuns,
    stored_boards: DataFrame | None,
) -> DataFrame:
    """Compute the runs' net changes, pruning input that cannot affect the result.

    Most boards are covered by the latest full run or already have stored rows. They need no earlier
    runs, and only recent dates from daily runs. The full input is read only for uncovered boards.
    Input under one megabyte per core doesn't justify the extra Spark jobs and is rebuilt in one.
    """
    latest_full_run_id = landed.last_run_id(FULL)
    if latest_full_run_id is None and stored_boards is not None:
        return _compute_daily_changes(table, keep, landed, stored_boards).filter(
            "board_id IS NOT NULL"
        )
    if latest_full_run_id is None or all(map(landed.is_small, table.sources)):
        return _compute_changes(table, landed, stored_boards)

    recent_runs = replace(
        landed, recent_days=table.overlap_days, after=latest_full_run_id - 1
    )
    recent_changes = keep(_compute_changes(table, recent_runs).filter("is_rebuilt"))
    uncovered_boards = keep(_find_uncovered_boards(table, landed, recent_changes))
    if uncovered_boards.isEmpty():
        return recent_changes
    backfill_runs = landed.of_boards(uncovered_boards, table.slots)
    if table.takes_snapshots and DAILY in landed.modes:
        # Avoid separate source scans for history, quotes and rates.
        backfill_runs = backfill_runs.scanned_once(table.feeds, keep)
    return recent_changes.unionByName(
        _compute_changes(table, backfill_runs, stored_boards)
    )


def _compute_daily_changes(
    table: BoardTable, keep: Materializer, landed: LandedRuns, stored_boards: DataFrame
) -> DataFrame:
    """Handle the ``_compute_pruned_changes`` case of a non-empty table and only daily runs."""
    if table.takes_snapshots:
        # Snapshots cover only the run date, so boards without stored rows need no backfill.
        return _compute_changes(table, landed, stored_boards)
    recent_changes = _compute_changes(
        table, replace(landed, recent_days=table.overlap_days)
    )
    uncovered_boards = keep(_find_uncovered_boards(table, landed, stored_boards))
    if uncovered_boards.isEmpty():
        return recent_changes
    backfill_runs = landed.of_boards(uncovered_boards, table.slots)
    if FALLBACK_COIN_FEED not in table.feeds:
        # Reuse these runs' input: all but the fallback feed is already decoded and materialized.
        backfill_runs = replace(
            backfill_runs, decoder=landed.decoder, shared=landed.shared
        )
    return recent_changes.join(uncovered_boards, "board_id", "anti").unionByName(
        _compute_changes(table, backfill_runs)
    )


def _compute_changes(
    table: BoardTable, landed: LandedRuns, stored_boards: DataFrame | None = None
) -> DataFrame:
    return compute_net_changes(
        table.fetch(landed), landed.runs, table.overlap_days, stored_boards
    )


def _find_uncovered_boards(
    table: BoardTable, landed: LandedRuns, covered_df: DataFrame
) -> DataFrame:
    """Return boards missing from ``covered_df`` for which the landed runs may produce rows."""
    uncovered_boards = landed.boards.join(
        covered_df.select("board_id").distinct(), "board_id", "anti"
    )
    return table.with_inputs(uncovered_boards, landed)
