"""Helpers to avoid repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, inline_outer, struct


def pushdown_barrier(**columns: Column) -> Column:
    """Project the named columns so that downstream filters don't recompute them.

    Catalyst pushes a predicate below a projection by inlining the expression at every reference,
    which is very expensive for parsing expressions. It can't push the predicate below a generator,
    so this wraps the columns in a generator that yields exactly one row.
    """
    return inline_outer(
        array(struct(*(col.alias(name) for name, col in columns.items())))
    )
