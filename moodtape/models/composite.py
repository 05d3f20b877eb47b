"""A composite market indicator, retrained monthly and evaluated walk-forward on later returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    first,
    last,
    lit,
    sqrt,
    trunc,
    when,
)

from moodtape.execution import materialize
from moodtape.functions.bands import is_valid_score
from moodtape.functions.numbers import positive_or_null
from moodtape.functions.prices import premium_percent
from moodtape.models import regression
from moodtape.models.features import with_market_features
from moodtape.models.sentiment import NEUTRAL_SCORE
from moodtape.operators import history
from moodtape.operators.align import Leg, align
from moodtape.operators.premiums import ASSETS, PREMIUM_SLOTS
from moodtape.operators.statistics import correlation
from moodtape.plans.premiums import MAX_PLAUSIBLE_PREMIUM
from moodtape.sizing import broadcast_lookup
from moodtape.sources.tables import read_table

HORIZON_DAYS = 7
PENALTY = 0.5

FEATURES = (
    "stock_mood",
    "crypto_mood",
    "volatility",
    "volatility_trend_20",
    "index_trend_5",
    "index_trend_20",
    "coin_premium",
    "gold_premium",
)


def composite_indicator_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next week's index return, in percent, for each board and trading day.

    ``indicator`` combines sentiment, volatility, momentum and premiums by ridge regression. Each
    month has its own model, trained on the ``training_rows`` whose outcome was known before the
    month began. ``baseline`` is the mean return of those rows; both are null without training data.
    ``forward_return`` is the realised return, or null if it is not yet known.
    """
    examples = materialize(_build_examples(spark, data_dir)).withColumn(
        "month_start", trunc("date", "month")
    )
    return examples.join(
        broadcast_lookup(_fit_monthly_models(examples)), "month_start", "left"
    ).select(
        "board_id",
        "date",
        "month_start",
        coalesce("training_rows", lit(0)).alias("training_rows"),
        regression.predict(col("coefficients"), FEATURES).alias("indicator"),
        "baseline",
        "forward_return",
    )


def composite_indicator_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly evaluation metrics for the composite indicator against realised returns.

    The indicator beats the baseline when ``indicator_error`` is below ``baseline_error``, the RMSE
    of always predicting the historical mean return. Metrics are null for months without a model.
    """
    indicator = col("indicator")
    actual = col("forward_return")

    def rmse(prediction: Column) -> Column:
        return sqrt(avg((prediction - actual) ** 2))

    return (
        composite_indicator_model(spark, data_dir)
        .filter(actual.isNotNull())
        .groupBy("month_start", "training_rows")
        .agg(
            count("*").alias("cases"),
            correlation(indicator, actual).alias("correlation"),
            avg((indicator * actual > 0).cast("int")).alias("hit_rate"),
            rmse(indicator).alias("indicator_error"),
            rmse(col("baseline")).alias("baseline_error"),
        )
    )


def _build_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features, forward log return and outcome date for each board and trading day."""
    daily_values = history.valued_days(read_table(spark, data_dir, "observations"))
    slots = ("sp500", "vix", "sentiment", "crypto_sentiment", *PREMIUM_SLOTS)
    wide_df = align(
        read_table(spark, data_dir, "boards"),
        daily_values,
        {slot: Leg(slot) for slot in slots},
    )

    def centre_score(slot: str) -> Column:
        return when(is_valid_score(col(slot)), col(slot) - NEUTRAL_SCORE)

    def compute_premium(asset: str) -> Column:
        local, foreign, unit = ASSETS[asset]
        percent = premium_percent(
            *(positive_or_null(col(slot)) for slot in (local, foreign, "fx")), unit
        )
        return when(F.abs(percent) <= MAX_PLAUSIBLE_PREMIUM, percent)

    def forward_fill_or_zero(signal: Column) -> Column:
        latest = last(signal, ignorenulls=True).over(
            history.cumulative_window("board_id")
        )
        return coalesce(latest, lit(0.0))

    signals = {
        "stock_mood": centre_score("sentiment"),
        "crypto_mood": centre_score("crypto_sentiment"),
        "coin_premium": compute_premium("coin"),
        "gold_premium": compute_premium("gold"),
    }
    filled_df = wide_df.withColumns(
        {name: forward_fill_or_zero(signal) for name, signal in signals.items()}
    )
    forward_window = history.date_range_window(
        HORIZON_DAYS, 2 * HORIZON_DAYS, "board_id"
    )
    level = col("index_level")
    return with_market_features(filled_df.filter("sp500 > 0 AND vix > 0")).select(
        "board_id",
        "date",
        *FEATURES,
        ((first(level).over(forward_window) - level) * 100).alias("forward_return"),
        first("date").over(forward_window).alias("outcome_date"),
    )


def _fit_monthly_models(examples: DataFrame) -> DataFrame:
    """Fit one model for each month in ``examples``, using only outcomes known before that month."""
    products_by_month = regression.cross_products(
        examples.filter("forward_return IS NOT NULL"),
        FEATURES,
        "forward_return",
        trunc("outcome_date", "month"),
    )
    models = []
    for (month,) in examples.select("month_start").distinct().collect():
        prior_products = [
            products
            for outcome_month, products in products_by_month.items()
            if outcome_month < month
        ]
        if prior_products:
            models.append((month, *regression.solve(sum(prior_products), PENALTY)))
    schema = "month_start date, training_rows bigint, baseline double, coefficients array<double>"
    # The limit drops no rows. It gives the query planner a size estimate for this small table.
    return examples.sparkSession.createDataFrame(models, schema).limit(len(models))
