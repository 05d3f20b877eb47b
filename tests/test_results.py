"""Check job results on empty tables and provide sample and messy results for SQL comparison."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from moodtape.jobs import all_jobs
from tests.landing import LandingWriter
from tests.scale import as_if_large

JOBS = all_jobs()

# Estimates, ML models, file exports and run replays have no reference SQL; see their own tests.
JOBS_WITHOUT_SQL = {
    "active_series_estimate",
    "collect_from_site_history",
    "collection_change_feed",
    "composite_indicator_model",
    "composite_indicator_report",
    "csv_tree_export",
    "daily_move_thresholds",
    "market_regimes",
    "next_score_forecast",
    "outlier_clipping",
    "premium_quantiles",
    "sentiment_estimate_model",
    "site_publish",
    "tick_lateness_quantiles",
}
JOBS_WITH_SQL = sorted(JOBS.keys() - JOBS_WITHOUT_SQL)


def run_jobs_concurrently(spark, data_dir: str, job_names) -> dict:
    """Run jobs in a thread pool, since small jobs mostly wait on the scheduler."""
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in job_names
        }


@pytest.fixture(scope="module")
def on_sample(spark, sample_dir):
    return run_jobs_concurrently(spark, sample_dir, JOBS_WITH_SQL)


@pytest.fixture(scope="module")
def on_messy(spark, messy_dir):
    with as_if_large(spark):
        return run_jobs_concurrently(spark, messy_dir, JOBS_WITH_SQL)


@pytest.fixture(scope="module")
def on_empty(spark, tmp_path_factory):
    return run_jobs_concurrently(
        spark, LandingWriter(tmp_path_factory.mktemp("empty")).land(), JOBS
    )


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(on_empty, name):
    assert on_empty[name].result().num_rows == 0
