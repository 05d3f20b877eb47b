"""Test sketches against their error bounds and outlier clipping against a Python reference."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from moodtape.expected import expected_sql
from moodtape.plans import premiums, quality, quotes
from tests.compare import rows, run_sql


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_grouped_values(data_dir: str, query: str) -> dict[tuple, list]:
    """Return the last column's sorted non-null values, grouped by the other columns."""
    groups = defaultdict(list)
    for *key, value in rows(run_sql(data_dir, query)):
        if value is not None:
            groups[tuple(key)].append(value)
    return groups


def assert_quantiles(
    sorted_values: list, estimates: dict[float, float], rank_error: float
) -> None:
    for quantile, estimate in estimates.items():
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = rank_error * len(sorted_values) + 1
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )


def test_premium_quantiles(spark, data_dir):
    premiums_sql = expected_sql("coin_premiums")
    groups = query_grouped_values(
        data_dir,
        f"SELECT fx_id, date_trunc('month', date)::DATE, premium FROM ({premiums_sql})",
    )
    result = rows(premiums.premium_quantiles(spark, data_dir))
    assert [row[:3] for row in result] == [
        (*key, len(values)) for key, values in groups.items()
    ]
    for fx_id, month, _, *estimates in result:
        assert_quantiles(
            groups[fx_id, month], dict(zip([0.05, 0.5, 0.95], estimates)), 0.01
        )


def test_daily_move_thresholds(spark, data_dir):
    prices_sql = expected_sql("price_days")
    groups = query_grouped_values(
        data_dir, f"SELECT kind, abs(value / previous - 1) FROM ({prices_sql})"
    )
    result = rows(quality.daily_move_thresholds(spark, data_dir))
    assert [row[:2] for row in result] == [
        (*key, len(values)) for key, values in groups.items()
    ]
    for kind, _, *estimates in result:
        assert_quantiles(
            groups[kind,], dict(zip([0.5, 0.99, 0.999], estimates)), 0.0005
        )


def test_tick_lateness_quantiles(spark, data_dir):
    delay_expr = "epoch_us(received_at) - epoch_us(quoted_at)"
    groups = query_grouped_values(
        data_dir, f"SELECT series_id, {delay_expr} FROM (SELECT DISTINCT * FROM ticks)"
    )
    micros_per_week = 168 * 3_600 * 10**6
    result = rows(quotes.tick_lateness_quantiles(spark, data_dir))
    assert [row[:3] for row in result] == [
        (*key, len(delays), sum(delay > micros_per_week for delay in delays))
        for key, delays in groups.items()
    ]
    for series_id, _, _, *estimates in result:
        assert_quantiles(groups[series_id,], dict(zip([0.5, 0.99], estimates)), 0.002)


def test_active_series_estimate(spark, landing):
    rng = random.Random(1)
    for day_number in (1, 2, 7, 8, 20):
        for series_id in rng.choices(range(30_000), k=12_000 if day_number < 20 else 3):
            value, origin = rng.choice(
                [(1.0, "live")] * 8 + [(None, "live"), (1.0, "archive")]
            )
            landing.observe(series_id, day_number, value, origin=origin)
    data_dir = landing.land()
    live_sql = "SELECT obs_date, series_id FROM observations WHERE origin = 'live' AND obs_value = 1"
    series_by_day = {
        date: series_ids
        for (date,), series_ids in query_grouped_values(data_dir, live_sql).items()
    }

    result = rows(quality.active_series_estimate(spark, data_dir))
    assert [row[:2] for row in result] == [
        (date, len(series_ids)) for date, series_ids in series_by_day.items()
    ]
    for date, _, daily_estimate, weekly_estimate in result:
        weekly_series = set().union(
            *(series_by_day.get(date - dt.timedelta(offset), ()) for offset in range(7))
        )
        assert daily_estimate == pytest.approx(len(set(series_by_day[date])), rel=0.05)
        assert weekly_estimate == pytest.approx(len(weekly_series), rel=0.05)


def test_outlier_clipping(spark, data_dir):
    def sigma_clip(log_returns: list[float], iterations: int = 0) -> tuple:
        mean = statistics.fmean(log_returns)
        threshold = 3 * statistics.pstdev(log_returns)
        inliers = [value for value in log_returns if abs(value - mean) <= threshold]
        if len(inliers) < len(log_returns):
            return sigma_clip(inliers, iterations + 1)
        return len(inliers), iterations, mean - threshold, mean + threshold

    prices_sql = expected_sql("price_days")
    groups = query_grouped_values(
        data_dir, f"SELECT series_id, ln(value / previous) FROM ({prices_sql})"
    )
    result = rows(quality.outlier_clipping(spark, data_dir))
    assert [row[:2] for row in result] == [
        (*key, len(log_returns)) for key, log_returns in groups.items()
    ]
    for series_id, total_count, removed_count, *stats in result:
        assert (total_count - removed_count, *stats) == pytest.approx(
            sigma_clip(groups[series_id,]), rel=1e-9
        )
