"""Check physical plan properties that affect performance on a large cluster."""

from __future__ import annotations

import inspect
import re

import pytest

from moodtape.jobs import all_jobs
from moodtape.plans.board_tables import BOARD_TABLES, COIN
from moodtape.plans.landed import LandedRuns
from tests.scale import as_if_large

REPORT_JOBS = {
    name: job
    for name, job in all_jobs().items()
    if job.__module__.startswith("moodtape.plans")
    and "store_dir" not in inspect.signature(job).parameters
}


@pytest.fixture(scope="module", autouse=True)
def large(spark):
    with as_if_large(spark):
        yield


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan_of(spark, sample_dir, explain):
    return lambda name, mode="simple": explain(
        REPORT_JOBS[name](spark, sample_dir), mode
    )


def assert_no_unaggregated_single_partition_shuffle(plan: str) -> None:
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
    # Only the partial results of a global aggregate may be shuffled to a single partition.
    for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert re.search(r"Aggregate\(keys?=\[\], functions=\[partial_", child_node)


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_avoid_cross_joins_row_udfs_and_single_partition_shuffles(
    plan_of, name
):
    assert_no_unaggregated_single_partition_shuffle(plan_of(name))


@pytest.mark.parametrize("table", BOARD_TABLES, ids=lambda table: table.name)
def test_board_tables_avoid_cross_joins_row_udfs_and_single_partition_shuffles(
    spark, sample_dir, explain, table
):
    assert_no_unaggregated_single_partition_shuffle(
        explain(table.fetch(LandedRuns(spark, sample_dir)))
    )


@pytest.mark.parametrize(
    "name", ["source_fallback", "provider_health", "spot_ticker_decode"]
)
def test_payload_bodies_are_scanned_and_parsed_once(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"FileScan parquet \[[^\]]*body", plan)) == 1
    assert plan.count("parseJson") == 1


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("market_chart_decode", 0),
        ("lenient_csv_scan", 0),
        ("kline_decode", 1),
        ("revision_report", 1),
        ("latest_n", 2),
        ("band_spells", 3),
        ("rolling_indicators", 3),
    ],
)
def test_number_of_shuffles(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange hashpartitioning") == shuffles


def test_daily_job_pushes_down_filters_and_prunes_columns(spark, sample_dir, explain):
    plan = explain(
        COIN.fetch(LandedRuns(spark, sample_dir, after=20, through=21)), "formatted"
    )
    scan = re.search(r"raw_payloads.*\nPushedFilters: (.*)\nReadSchema: (.*)", plan)
    filters, columns = scan.groups()
    for expected_filter in (
        "GreaterThan(run_id,20)",
        "In(feed, [",
        "EqualNullSafe(http_status,200)",
    ):
        assert expected_filter in filters
    assert "page_no" not in columns and "fetched_at" not in columns


def test_latest_values_partially_aggregates_before_first_shuffle(plan_of):
    scan_stage = plan_of("latest_values").rpartition("Exchange")[2]
    assert re.search(r"HashAggregate\(keys=\[series_id.*partial_max_by", scan_stage)


def test_daily_leaders_uses_partial_window_group_limit(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", plan_of("premium_daily_leaders")
    )
