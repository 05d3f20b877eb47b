"""Classification of sentiment scores into five bands."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, when

LOWEST_SCORE = 0.0
HIGHEST_SCORE = 100.0


class Band(NamedTuple):
    lowest: int
    highest: int
    label: str
    korean_label: str
    color: str


# Dashboard legend: the integer score range, labels and chart colour of each band.
BANDS = (
    Band(0, 24, "Extreme Fear", "극도의 공포", "#dc2626"),
    Band(25, 44, "Fear", "공포", "#ea580c"),
    Band(45, 55, "Neutral", "중립", "#ca8a04"),
    Band(56, 75, "Greed", "탐욕", "#16a34a"),
    Band(76, 100, "Extreme Greed", "극도의 탐욕", "#15803d"),
)


def is_valid_score(value: Column) -> Column:
    """Return whether the value is between 0 and 100, inclusive."""
    return value.between(LOWEST_SCORE, HIGHEST_SCORE)


def clamp_score(value: Column) -> Column:
    """Clamp the value to the range 0 to 100."""
    return least(greatest(value, lit(LOWEST_SCORE)), lit(HIGHEST_SCORE))


def whole_score(value: Column) -> Column:
    """Truncate the value toward zero, keeping it a double to avoid integer overflow."""
    return value - value % 1.0


def band_label(score: Column, korean: bool = False) -> Column:
    """Return the score's band label. Scores are truncated, and the outer bands are unbounded."""
    return _select_by_band(
        score, [band.korean_label if korean else band.label for band in BANDS]
    )


def band_color(score: Column) -> Column:
    """Return the chart colour of the score's band."""
    return _select_by_band(score, [band.color for band in BANDS])


def band_columns(value: Column) -> list[Column]:
    """Return the ``score``, ``label`` and ``color`` display columns for a stored value."""
    return [
        whole_score(value).alias("score"),
        band_label(value).alias("label"),
        band_color(value).alias("color"),
    ]


def band_advice(score: Column) -> Column:
    """Return the legend's signal: ``buy`` in the lowest band, ``sell`` in the highest, or null."""
    return _select_by_band(score, ["buy", None, None, None, "sell"])


def _select_by_band(score: Column, choices: Sequence[str | None]) -> Column:
    case_expr = when(score >= BANDS[-1].lowest, choices[-1])
    for band, choice in zip(BANDS[:-1], choices):
        case_expr = case_expr.when(score < band.highest + 1, choice)
    return case_expr
