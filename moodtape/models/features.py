"""Features derived from a board's index and volatility, with no look-ahead."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lag, least, log, when

from moodtape.operators.history import date_ordered_window, cumulative_window

MARKET_FEATURES = (
    "index_move",
    "index_trend_5",
    "index_trend_20",
    "index_trend_60",
    "volatility",
    "volatility_trend_5",
    "volatility_trend_20",
)

# A one-day change of 2x in the index or 4x in volatility is implausible and treated as bad data.
_INDEX_OUTLIER_THRESHOLD = math.log(2)
_VOLATILITY_OUTLIER_THRESHOLD = math.log(4)


def with_market_features(df: DataFrame) -> DataFrame:
    """Add ``MARKET_FEATURES`` to each board's daily rows. ``sp500`` and ``vix`` must be positive.

    A trend is a log level minus its moving average over the given number of rows, after replacing
    outliers. ``index_level`` is the cleaned log level of the index, starting from zero.
    """
    window = date_ordered_window("board_id")

    def compute_trend(level_col: str, periods: int) -> Column:
        return col(level_col) - avg(level_col).over(window.rowsBetween(1 - periods, 0))

    log_index, log_vix = log("sp500"), log("vix")
    log_return = log_index - lag(log_index).over(window)
    recent_vix = [log_vix, *(lag(log_vix, offset).over(window) for offset in (1, 2))]
    median = sum(recent_vix) - least(*recent_vix) - greatest(*recent_vix)
    is_outlier = F.abs(log_vix - median) > _VOLATILITY_OUTLIER_THRESHOLD
    cleaned_cols = {
        "index_move": when(
            F.abs(log_return) < _INDEX_OUTLIER_THRESHOLD, log_return
        ).otherwise(0.0),
        "volatility": when(is_outlier, median).otherwise(log_vix),
    }
    trend_cols = {
        f"index_trend_{n}": compute_trend("index_level", n) for n in (5, 20, 60)
    }
    trend_cols |= {
        f"volatility_trend_{n}": compute_trend("volatility", n) for n in (5, 20)
    }
    return (
        df.withColumns(cleaned_cols)
        .withColumn(
            "index_level", F.sum("index_move").over(cumulative_window("board_id"))
        )
        .withColumns(trend_cols)
    )
