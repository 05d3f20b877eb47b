"""Estimating and forecasting sentiment scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, datediff, lag, least, lit, log, when

from moodtape.execution import materialize
from moodtape.functions.bands import clamp_score, is_valid_score
from moodtape.models import regression
from moodtape.models.features import MARKET_FEATURES, with_market_features
from moodtape.operators import history
from moodtape.operators.align import Leg, align
from moodtape.sources.tables import read_table

TEST_FROM = dt.date(2025, 2, 1)
NEUTRAL_SCORE = 50.0


def sentiment_estimate_model(
    spark: SparkSession, data_dir: str, test_from: dt.date = TEST_FROM
) -> DataFrame:
    """Estimate stock sentiment from index momentum and volatility, including days with no score.

    A single linear model is trained across all boards on the scores dated before ``test_from``.
    """
    daily_values = history.valued_days(read_table(spark, data_dir, "observations"))
    legs = {slot: Leg(slot) for slot in ("sp500", "vix", "sentiment")}
    market_df = align(read_table(spark, data_dir, "boards"), daily_values, legs).filter(
        "sp500 > 0 AND vix > 0"
    )

    actual = when(is_valid_score(col("sentiment")), col("sentiment"))
    split = (
        when(actual.isNull(), "unlabelled")
        .when(col("date") < test_from, "train")
        .otherwise("test")
    )
    examples = materialize(
        with_market_features(market_df).select(
            "board_id",
            "date",
            split.alias("split"),
            actual.alias("actual"),
            *MARKET_FEATURES,
        )
    )
    estimate = regression.fit(
        examples.filter("split = 'train'"),
        MARKET_FEATURES,
        "actual",
        lit(NEUTRAL_SCORE),
        penalty=0.01,
    )
    return examples.withColumn("estimate", clamp_score(estimate)).drop(*MARKET_FEATURES)


def next_score_forecast(
    spark: SparkSession, data_dir: str, test_from: dt.date = TEST_FROM
) -> DataFrame:
    """Forecast each score dated ``test_from`` or later from the preceding scores.

    The model predicts the change from the previous score. It captures mean reversion towards
    neutral, which is stronger over longer gaps, and partial reversal of the last change. Without
    training data it falls back to the previous score.
    """
    scores = history.get_valid_sentiment_scores(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "series_catalog"),
    )
    window = history.date_ordered_window("series_id")
    date = col("date")
    value = col("value")
    previous = col("previous")
    gap_days = least(datediff(date, lag(date).over(window)), lit(30))
    features = {
        "stretch": previous - NEUTRAL_SCORE,
        "stretch_over_gap": (previous - NEUTRAL_SCORE) * log(gap_days),
        "last_step": coalesce(previous - lag(value, 2).over(window), lit(0.0)),
    }
    examples = materialize(
        history.with_previous_value(scores)
        .withColumns({**features, "step": value - previous})
        .filter(previous.isNotNull())
    )
    predicted_change = regression.fit(
        examples.filter(date < test_from),
        list(features),
        "step",
        lit(0.0),
        penalty=0.05,
    )
    return examples.filter(date >= test_from).select(
        *history.DAY_KEY,
        value.alias("actual"),
        previous,
        clamp_score(previous + predicted_change).alias("forecast"),
    )
