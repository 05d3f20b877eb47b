"""Test trained models for holdout accuracy and absence of look-ahead bias."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from moodtape.expected import expected_sql
from moodtape.models import composite, regimes, regression, sentiment
from tests.compare import assert_results_equal, rows, run_sql
from tests.landing import LandingWriter, day

PANEL_SQL = expected_sql("board_history_panel")


def rmse(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


def test_regression_matches_least_squares_and_ignores_constant_feature(spark):
    rng = np.random.default_rng(1)
    features = rng.normal(size=(200, 2))
    target = 3 + features @ [2, -1] + rng.normal(size=200)
    constant_feature = np.full(200, 7.0)
    training_df = spark.createDataFrame(
        np.c_[features, constant_feature, target], ["a", "b", "c", "y"]
    )
    [cross_products] = regression.cross_products(
        training_df, "abc", "y", lit(True)
    ).values()
    expected = np.linalg.lstsq(np.c_[np.ones(200), features], target)[0]
    model = regression.solve(cross_products, penalty=0)
    assert model.coefficients == pytest.approx([*expected, 0], abs=1e-4)


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_sentiment_is_estimated_for_every_market_day(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = sentiment.sentiment_estimate_model(spark, data_dir)
    expected_days_sql = f"""
        SELECT board_id, date,
               CASE WHEN actual IS NULL THEN 'unlabelled'
                    WHEN date < '2025-02-01' THEN 'train' ELSE 'test' END AS split, actual
        FROM (SELECT *, if(sentiment BETWEEN 0 AND 100, sentiment, NULL) AS actual FROM ({PANEL_SQL}))
        WHERE sp500 > 0 AND vix > 0"""
    assert_results_equal(
        result_df.drop("estimate"), run_sql(data_dir, expected_days_sql)
    )

    result_pdf = result_df.toPandas()
    assert result_pdf.estimate.between(0, 100).all()
    if tables == "sample_dir":
        train = result_pdf[result_pdf.split == "train"]
        test = result_pdf[result_pdf.split == "test"]
        assert rmse(test.estimate - test.actual) < 0.6 * rmse(
            train.actual.mean() - test.actual
        )


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_forecast_covers_every_holdout_score(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = sentiment.next_score_forecast(spark, data_dir)
    expected_days_sql = f"""
        SELECT series_id, date, score AS actual,
               lag(score) OVER (PARTITION BY series_id ORDER BY date) AS previous
        FROM ({expected_sql("smoothed_sentiment")})
        QUALIFY previous IS NOT NULL AND date >= '2025-02-01'"""
    assert_results_equal(
        result_df.drop("forecast"), run_sql(data_dir, expected_days_sql)
    )

    result_pdf = result_df.toPandas()
    assert result_pdf.forecast.between(0, 100).all()
    assert rmse(result_pdf.forecast - result_pdf.actual) < rmse(
        result_pdf.previous - result_pdf.actual
    )


def land_contrarian_market(landing: LandingWriter) -> None:
    """Add six months of data where the index rises on low sentiment and falls on high sentiment."""
    rng = random.Random(1)
    sentiment_id, index_id, vix_id = map(
        landing.series, ["stock_sentiment", "stock_index", "volatility"]
    )
    landing.board(sentiment_id=sentiment_id, sp500_id=index_id, vix_id=vix_id)
    index_level = 100.0
    for day_number in range(1, 183):
        sentiment_offset = 40 * math.sin(day_number / 9)
        index_level *= math.exp(-sentiment_offset / 4_000 + rng.gauss(0, 0.002))
        landing.observe(sentiment_id, day_number, 50 + sentiment_offset)
        landing.observe(
            index_id, day_number, index_level * (10 if day_number == 70 else 1)
        )
        landing.observe(vix_id, day_number, rng.uniform(15, 20))


def test_models_have_no_lookahead_bias(spark, landing):
    split_date = day(122)

    def collect_predictions(data_dir: str) -> list:
        prediction_dfs = [
            sentiment.sentiment_estimate_model(spark, data_dir, split_date).drop(
                "actual"
            ),
            sentiment.next_score_forecast(spark, data_dir, split_date).drop("actual"),
            composite.composite_indicator_model(spark, data_dir).drop("forward_return"),
        ]
        last_unaffected_dates = [day(126), day(126), day(125)]
        return [
            rows(df.where(col("date") <= cutoff_date))
            for df, cutoff_date in zip(prediction_dfs, last_unaffected_dates)
        ]

    land_contrarian_market(landing)
    before = collect_predictions(landing.land())
    for day_number in range(126, 183):
        landing.observe(1, day_number, 3.0)
        landing.observe(2, day_number + 1, 90.0 + day_number % 7)
        landing.observe(3, day_number + 1, 40.0)
    after = collect_predictions(landing.land())

    for old_rows, new_rows in zip(before, after):
        assert old_rows and [row[:2] for row in old_rows] == [
            row[:2] for row in new_rows
        ]
        float_values = [
            [value for row in records for value in row if isinstance(value, float)]
            for records in (old_rows, new_rows)
        ]
        assert float_values[1] == pytest.approx(float_values[0], rel=1e-9)


def test_composite_indicator_detects_signal_out_of_sample(spark, landing):
    land_contrarian_market(landing)
    report_pdf = composite.composite_indicator_report(spark, landing.land()).toPandas()
    report_pdf = report_pdf.sort_values("month_start")
    assert [month.month for month in report_pdf.month_start] == [1, 2, 3, 4, 5, 6]
    assert report_pdf.training_rows.tolist() == [
        0,
        *(days - 7 for days in (31, 60, 91, 121, 152)),
    ]
    march_onward_pdf = report_pdf[2:]
    assert (march_onward_pdf.correlation > 0.8).all()
    assert (
        march_onward_pdf.indicator_error < 0.7 * march_onward_pdf.baseline_error
    ).all()


def test_composite_indicator_covers_every_day_and_is_null_only_without_training_data(
    spark, landing
):
    land_contrarian_market(landing)
    result_df = composite.composite_indicator_model(spark, landing.land())
    assert rows(result_df.select("date", col("indicator").isNull())) == [
        (day(day_number), day_number <= 31) for day_number in range(1, 183)
    ]


def test_three_tight_clusters_of_distinct_points_yield_five_regimes(spark, landing):
    rng = random.Random(1)
    landing.board(sentiment_id=1, vix_id=2)
    for day_number in range(300):
        landing.observe(1, day_number, 20 + 30 * (day_number % 3) + rng.random() / 1000)
        landing.observe(2, day_number, 40 - 12 * (day_number % 3) + rng.random() / 1000)
    result_df = regimes.market_regimes(spark, landing.land())
    assert {row[-1] for row in rows(result_df)} == {0, 1, 2, 3, 4}


def test_regime_clusters_are_compact_converged_and_ordered_by_sentiment(
    spark, sample_dir
):
    result_df = regimes.market_regimes(spark, sample_dir)
    expected_days_sql = f"""
        SELECT board_id, date, sentiment, vix FROM ({PANEL_SQL})
        WHERE sentiment BETWEEN 0 AND 100 AND vix > 0"""
    assert_results_equal(
        result_df.drop("regime"), run_sql(sample_dir, expected_days_sql)
    )

    result_pdf = result_df.toPandas()
    points = np.c_[result_pdf.sentiment, np.log(result_pdf.vix)]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[result_pdf.regime == regime].mean(axis=0) for regime in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (np.diff(centroids[:, 0]) > 0).all()
    assert (squared_distances.argmin(axis=1) == result_pdf.regime).mean() > 0.98
    assert ((points - centroids[result_pdf.regime]) ** 2).sum() < 0.3 * (
        points**2
    ).sum()


def test_regimes_handle_few_points_with_constant_volatility(spark, landing):
    landing.board(sentiment_id=1, vix_id=2)
    for day_number, score in enumerate([90.0, 10.0, 90.0, 101.0, 50.0]):
        landing.observe(1, day_number, score)
        landing.observe(2, day_number, 17.3)
    result_df = regimes.market_regimes(spark, landing.land())
    assert [row[-1] for row in rows(result_df)] == [2, 0, 2, 1]
