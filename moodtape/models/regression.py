"""Ridge regression from sufficient statistics (sums of cross products).

The sums are computed in a single pass and are additive across groups. One pass therefore yields
every monthly model of a walk-forward test, whereas fitting an estimator month by month would scan
the history once per month.
"""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit


class Model(NamedTuple):
    """A fitted model: training row count, target mean, and coefficients with the intercept first."""

    rows: int
    mean: float
    coefficients: list[float]


def cross_products(
    df: DataFrame, features: Sequence[str], target: str, group_key: Column
) -> dict[Hashable, np.ndarray]:
    """Compute the Gram matrix of a constant 1, the features and the target for each group.

    Only one small matrix per group is collected to the driver. Intended for a few groups.
    """
    terms = ["1D", *(f"`{name}`" for name in (*features, target))]
    upper_indexes = np.triu_indices(len(terms))
    sums_sql = ", ".join(
        f"sum({terms[i]} * {terms[j]})" for i, j in zip(*upper_indexes)
    )
    matrices = {}
    for key, values in df.groupBy(group_key).agg(expr(f"array({sums_sql})")).collect():
        matrix = np.zeros((len(terms), len(terms)))
        matrix[upper_indexes] = matrix.T[upper_indexes] = values
        matrices[key] = matrix
    return matrices


def solve(products: np.ndarray, penalty: float) -> Model:
    """Fit a model from a Gram matrix. ``penalty`` is the L2 penalty on the standardised weights."""
    moments = products / products[0, 0]
    means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(means, means)
    feature_cov = covariance[:-1, :-1]
    target_cov = covariance[:-1, -1]
    # The epsilon gives zero-variance features a weight of zero.
    shrinkage = np.diag(penalty * np.diag(feature_cov) + 1e-9)
    weights = np.linalg.solve(feature_cov + shrinkage, target_cov)
    intercept = float(means[-1] - weights @ means[:-1])
    return Model(int(products[0, 0]), float(means[-1]), [intercept, *weights.tolist()])


def predict(coefficients: Column, features: Sequence[str]) -> Column:
    """Build the prediction column from an array of model coefficients."""
    terms = (
        coefficients[index] * col(name) for index, name in enumerate(features, start=1)
    )
    return sum(terms, coefficients[0])


def fit(
    train_df: DataFrame,
    features: Sequence[str],
    target: str,
    fallback: Column,
    penalty: float,
) -> Column:
    """Fit one model and return its prediction, or ``fallback`` if there are no training rows."""
    products = cross_products(train_df, features, target, lit(True))
    if not products:
        return fallback
    return predict(lit(solve(products[True], penalty).coefficients), features)
