"""Small lookup tables expressed as map literals to avoid a join."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, map_from_arrays, try_element_at


def lookup(
    key: Column, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Return the value for ``key`` in ``mapping``, or ``default`` if there is none."""
    map_col = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    value = try_element_at(map_col, key)
    return value if default is None else coalesce(value, lit(default))
