"""Strict JSON validation with lenient field extraction.

Spark's parsers stop after the first value and ignore trailing content, such as an error page
appended to a response. To detect this, :func:`parse_document` wraps the text in an array between
two sentinels. The sentinel is the text's own hash, so the text can't forge it. It is the third
element only if the text was exactly one JSON value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, try_parse_json, try_variant_get, xxhash64


def parse_document(text: Column) -> Column:
    """Parse JSON text once, for use with :func:`is_valid_json` and :func:`json_path`."""
    sentinel = xxhash64(text).cast("string")
    return try_parse_json(
        concat(*map(lit, ("[", sentinel, ",", text, ",", sentinel, "]")))
    )


def is_valid_json(document: Column) -> Column:
    """Return whether the parsed text was exactly one complete JSON value. Never null."""
    first, third = (
        try_variant_get(document, f"$[{index}]", "bigint") for index in (0, 2)
    )
    return (first == third).eqNullSafe(True)


def json_path(document: Column, path: str, data_type: str = "string") -> Column:
    """Extract the value at a path such as ``$.result.output[0]``. Null if missing or mistyped.

    Quoted and unquoted numbers can both be read as strings. An array element of the wrong type
    becomes null without affecting the other elements.
    """
    return try_variant_get(document, "$[1]" + path.removeprefix("$"), data_type)
