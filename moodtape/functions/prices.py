"""Price calculations. Don't reorder the operations, as that can change the last rounded digit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import try_divide

# Grams per troy ounce as used in gold premium quotes, slightly above the exact value.
GRAMS_PER_OUNCE = 31.1035


def percent_change(new: Column, old: Column) -> Column:
    """Return the percentage change from ``old`` to ``new``, or null if ``old`` is zero."""
    return (try_divide(new, old) - 1) * 100


def local_equivalent(
    foreign_price: Column, fx_rate: Column, unit_ratio: Column | float = 1.0
) -> Column:
    """Convert a foreign price to local currency per local unit.

    ``unit_ratio`` is the number of local units in one foreign unit.
    """
    return (foreign_price / unit_ratio) * fx_rate


def premium_percent(
    local_price: Column,
    foreign_price: Column,
    fx_rate: Column,
    unit_ratio: Column | float = 1.0,
) -> Column:
    """Return the local price's unrounded percentage premium over the converted foreign price."""
    return percent_change(
        local_price, local_equivalent(foreign_price, fx_rate, unit_ratio)
    )
