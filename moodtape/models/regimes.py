"""Market regimes: clusters of days with similar sentiment and volatility."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    lit,
    stddev_pop,
    struct,
)

from moodtape.execution import cached, materialize
from moodtape.functions.bands import is_valid_score
from moodtape.operators import history
from moodtape.operators.align import Leg, align
from moodtape.operators.statistics import has_multiple_values
from moodtape.sources.tables import read_table

log = logging.getLogger(__name__)

_MAX_ITERATIONS = 300


def market_regimes(spark: SparkSession, data_dir: str, regimes: int = 5) -> DataFrame:
    """Cluster each board's days into k-means regimes, numbered from 0 by ascending mean sentiment.

    Sentiment and log volatility are standardised so that they have equal weight. Many boards share
    the same series, so the model is fitted on distinct points, each weighted by its row count.
    """
    daily_values = history.valued_days(read_table(spark, data_dir, "observations"))
    legs = {slot: Leg(slot) for slot in ("sentiment", "vix")}
    wide_df = align(
        read_table(spark, data_dir, "boards"), daily_values, legs, how="inner"
    )
    valid_df = materialize(
        wide_df.filter(is_valid_score(F.col("sentiment")) & (F.col("vix") > 0))
    )

    features = _standardise(valid_df, [F.col("sentiment"), F.log("vix")])
    weighted_points = valid_df.groupBy(array(*features).alias("point")).count()
    with cached(weighted_points):
        num_clusters = min(regimes, weighted_points.count())
        if num_clusters < 2:
            return valid_df.withColumn("regime", lit(0))
        centres = _fit_centres(weighted_points, num_clusters)

    clustered_df = valid_df.withColumn("cluster", _nearest_centre(features, centres))
    means = (
        clustered_df.groupBy("cluster").agg(avg("sentiment").alias("mean")).collect()
    )
    sorted_clusters = [
        row.cluster for row in sorted(means, key=lambda row: (row.mean, row.cluster))
    ]
    regime = array_position(lit(sorted_clusters), F.col("cluster")) - 1
    return clustered_df.withColumn("regime", regime.cast("int")).drop("cluster")


def _standardise(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    stats = [
        struct(avg(col), stddev_pop(col), has_multiple_values(col)) for col in features
    ]
    return [
        (feature - mean) / stddev if has_variance else lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(
            features, df.agg(*stats).first()
        )
    ]


def _fit_centres(points: DataFrame, num_clusters: int) -> list[list[float]]:
    k_means = KMeans(k=num_clusters, weightCol="count", initSteps=5, tol=1e-3, seed=1)
    features_df = points.select(
        array_to_vector(F.col("point")).alias("features"), "count"
    )
    model = k_means.setMaxIter(_MAX_ITERATIONS).fit(features_df)
    if model.summary.numIter == _MAX_ITERATIONS:
        log.warning(
            "the regimes were still moving after %d iterations", _MAX_ITERATIONS
        )
    return [centre.tolist() for centre in model.clusterCenters()]


def _nearest_centre(
    features: Sequence[Column], centres: Sequence[Sequence[float]]
) -> Column:
    distances = array(
        *(
            sum((feature - coord) ** 2 for feature, coord in zip(features, centre))
            for centre in centres
        )
    )
    return array_position(distances, array_min(distances)).cast("int")
