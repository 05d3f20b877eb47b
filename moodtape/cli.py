"""Command-line interface. See ``python -m moodtape --help``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path

from moodtape.execution import releasing_copies
from moodtape.jobs import all_jobs
from moodtape.operators.runs import DAILY, FULL
from moodtape.plans.board_tables import BOARD_TABLES
from moodtape.plans.collection import collect
from moodtape.plans.site import render_site
from moodtape.session import build_session
from moodtape.sinks.commits import CommitLog
from moodtape.sinks.file_store import FileStore
from moodtape.sinks.file_tree import write_file_tree
from moodtape.sources.csv_text import read_csv_tree
from moodtape.sources.feeds import JsonPaths
from moodtape.streaming.runner import TriggerConfig

_DATA_HELP = "folder of landed tables"
_STORE_HELP = "folder of stored tables and exports"
_TREE_HELP = "folder laid out as <board_id>/<folder>/<name>.csv"
_NAMES_HELP = "JSON file with your own file_names, spellings and field_paths"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exceptions propagate so that the process exits with a non-zero status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("moodtape").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="moodtape")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    collect_cmd = subparsers.add_parser(
        "collect", help="update every board's five tables"
    )
    collect_cmd.set_defaults(command=_collect)
    collect_cmd.add_argument("data_dir", help=_DATA_HELP)
    collect_cmd.add_argument("store_dir", help=_STORE_HELP)
    mode = collect_cmd.add_mutually_exclusive_group()
    mode.add_argument(
        "--daily", action="store_true", help="apply new runs instead of rebuilding"
    )
    mode.add_argument("--after-run", type=int, help="rebuild only from later full runs")
    collect_cmd.add_argument(
        "--table",
        action="append",
        choices=[table.name for table in BOARD_TABLES],
        help="update only this table; may be repeated",
    )
    collect_cmd.add_argument("--through-run", type=int, help="leave out later runs")
    collect_cmd.add_argument(
        "--overlap-days", type=int, help="earlier days that a daily run corrects"
    )
    collect_cmd.add_argument(
        "--names", type=_load_name_overrides, default={}, help=_NAMES_HELP
    )

    run_cmd = subparsers.add_parser("run", help="run any job or report")
    run_cmd.set_defaults(command=_run)
    run_cmd.add_argument(
        "job", choices=all_jobs(), metavar="job", help="a name from the list command"
    )
    run_cmd.add_argument("data_dir", help=_DATA_HELP)
    run_cmd.add_argument("--store-dir", help=f"{_STORE_HELP}, for jobs that write")
    run_cmd.add_argument(
        "--output", help="new folder for the result as Parquet; else some rows show"
    )
    run_cmd.add_argument(
        "--every", help='keep a stream running, with a batch every "1 minute" or so'
    )
    run_cmd.add_argument(
        "--files-per-batch", type=int, help="limit on the size of a stream's batches"
    )
    run_cmd.add_argument(
        "--names", type=_load_name_overrides, default={}, help=_NAMES_HELP
    )

    land_cmd = subparsers.add_parser(
        "land-csv", help="turn a tree of CSV files into the csv_files table"
    )
    land_cmd.set_defaults(command=_land_csv)
    land_cmd.add_argument("root", help=_TREE_HELP)
    land_cmd.add_argument("data_dir", help=_DATA_HELP)

    write_cmd = subparsers.add_parser(
        "write-csv", help="write a store's dashboard files as real files"
    )
    write_cmd.set_defaults(command=_write_csv)
    write_cmd.add_argument("store_dir", help=_STORE_HELP)
    write_cmd.add_argument("root", help=_TREE_HELP)
    write_cmd.add_argument(
        "--coin-files", action="store_true", help="the edited coin files instead"
    )

    superseded_cmd = subparsers.add_parser(
        "superseded", help="list the folders that a dataset has outgrown"
    )
    superseded_cmd.set_defaults(command=_list_superseded)
    superseded_cmd.add_argument("dataset", help="path of a stored table or an export")

    subparsers.add_parser("list", help="describe all jobs").set_defaults(
        command=_list_jobs
    )
    return parser


def _load_name_overrides(path: str) -> dict:
    overrides = json.loads(Path(path).read_text(encoding="utf-8"))
    for feed, paths in overrides.get("field_paths", {}).items():
        overrides["field_paths"][feed] = JsonPaths(**paths)
    return overrides


def _collect(options: argparse.Namespace) -> None:
    tables = [
        table
        for table in BOARD_TABLES
        if not options.table or table.name in options.table
    ]
    if options.overlap_days is not None:
        tables = [replace(table, overlap_days=options.overlap_days) for table in tables]
    collect(
        build_session(),
        options.data_dir,
        options.store_dir,
        DAILY if options.daily else FULL,
        tables,
        after_run=options.after_run,
        through_run=options.through_run,
        field_paths=options.names.get("field_paths"),
    )


def _run(options: argparse.Namespace) -> None:
    job = all_jobs()[options.job]
    job_kwargs = options.names | (
        {"store_dir": options.store_dir} if options.store_dir else {}
    )
    if options.every or options.files_per_batch:
        job_kwargs["pace"] = TriggerConfig(options.files_per_batch, options.every)
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters:
        raise SystemExit(f"{options.job} takes no {' or '.join(sorted(unsupported))}")

    spark = build_session()
    with releasing_copies(spark):
        result_df = job(spark, options.data_dir, **job_kwargs)
        if options.output:
            result_df.write.parquet(options.output)
        else:
            result_df.show()


def _land_csv(options: argparse.Namespace) -> None:
    files_df = read_csv_tree(build_session(), options.root)
    files_df.write.parquet(f"{options.data_dir}/csv_files.parquet")


def _write_csv(options: argparse.Namespace) -> None:
    spark = build_session()
    if options.coin_files:
        files_df = FileStore(spark, f"{options.store_dir}/coin_files").read()
    else:
        files_df = render_site(spark, options.store_dir)
    with releasing_copies(spark):
        write_file_tree(files_df, options.root).groupBy("state").count().show()


def _list_superseded(options: argparse.Namespace) -> None:
    for folder in CommitLog(build_session(), options.dataset).superseded():
        print(folder)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(all_jobs().items()):
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
