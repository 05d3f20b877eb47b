"""The two rounding methods used by stored tables.

Near ties they differ from each other and from Spark's ``round`` and ``bround``, which use the
decimal representation. For example, 2.675 is stored in binary as 2.67499999999999982..., so exact
rounding gives 2.67, while scaling by 100 produces exactly 267.5 and gives 2.68.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, signum, when

_SPLITTER = float(2**27 + 1)
_MAX_EXACT_DECIMALS = 11


def round_scaled(value: Column, decimals: int) -> Column:
    """Scale by a power of ten as a double, round half to even and scale back, as NumPy does."""
    scale = float(10**decimals)
    return _without_negative_zero(rint(value * scale) / scale)


def round_exact(value: Column, decimals: int) -> Column:
    """Round the exact binary value half to even, matching Python's ``round``.

    Scaling only affects the result when the product is a tie. In that case, the sign of its
    rounding error, computed with Dekker's exact multiplication, determines the rounding direction.
    ``value`` is referenced many times, so pass a plain column rather than an expensive expression.
    """
    if not 0 <= decimals <= _MAX_EXACT_DECIMALS:
        raise ValueError(f"decimals must lie from 0 to {_MAX_EXACT_DECIMALS}")
    scale = float(10**decimals)
    scaled = value * scale
    nearest = rint(scaled)

    split_product = value * _SPLITTER
    high_bits = split_product - (split_product - value)
    error = (high_bits * scale - scaled) + (value - high_bits) * scale

    is_tie = F.abs(scaled - nearest) == 0.5
    rounded = when(is_tie, rint(scaled + signum(error) * 0.5)).otherwise(nearest)
    needs_rounding = F.abs(scaled) < float(2**53)
    return when(needs_rounding, _without_negative_zero(rounded / scale)).otherwise(
        value
    )


def _without_negative_zero(value: Column) -> Column:
    return value + 0.0
