"""Extraction of HTML elements from provider pages, using regexes that run in the JVM.

Tag and attribute names are case-insensitive, and attribute values may be single-quoted,
double-quoted or unquoted. Text within a tag's angle brackets is never treated as content. Nested
tables, comments and entities are not supported. Quantifiers over page content are possessive to
prevent stack overflows on large pages.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
)

from moodtape.functions.text import trim

_ATTRIBUTE = r"""(?:\s*+[^\s=>]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+)"""
_ANY_TAG = rf"(?:</?[A-Za-z][^\s>]*+{_ATTRIBUTE}*+\s*+>)"


def element_text(html: Column) -> Column:
    """Strip HTML tags and trim the remaining text."""
    return trim(regexp_replace(html, _ANY_TAG, ""))


def first_element(html: Column, tag: str, css_class: str | None = None) -> Column:
    """Return the first match's inner HTML, or an empty string. Classes match as whole words."""
    return regexp_extract(html, _element_pattern(tag, css_class), 1)


def elements(html: Column, tag: str) -> Column:
    """Return the inner HTML of all matching elements, in document order."""
    return regexp_extract_all(html, lit(_element_pattern(tag)), 1)


def labelled_cell(html: Column, label: str) -> Column:
    """Return the inner HTML of the next ``td`` after the first ``th`` containing ``label``.

    Returns an empty string if no ``td`` follows in that row, with no fallback to later headers.
    """
    label_pattern = f"{_ANY_TAG}*+".join(re.escape(char) for char in label)
    header_end = _closing_tag_pattern("th")
    header = f"{_opening_tag_pattern('th')}{_skip_until_pattern(f'{header_end}|{label_pattern}')}{label_pattern}{_skip_until_pattern(header_end)}"
    siblings = _skip_until_pattern(r"(?i:</?(?:td|tr|table))[\s>]")
    return regexp_extract(html, f"{header}{siblings}(?:{_element_pattern('td')})?", 1)


def _element_pattern(tag: str, css_class: str | None = None) -> str:
    return (
        f"{_opening_tag_pattern(tag, css_class)}((?s:.*?)){_closing_tag_pattern(tag)}"
    )


def _opening_tag_pattern(tag: str, css_class: str | None = None) -> str:
    class_lookahead = ""
    if css_class:
        name = re.escape(css_class)
        value = (
            rf"""(?:"(?:[^"]*\s)?{name}[\s"]|'(?:[^']*\s)?{name}[\s']|{name}[\s>])"""
        )
        class_lookahead = rf"(?={_ATTRIBUTE}*?\s*+(?i:class)\s*+=\s*+{value})"
    return rf"<(?i:{tag})(?=[\s>]){class_lookahead}{_ATTRIBUTE}*+\s*+>"


def _closing_tag_pattern(tag: str) -> str:
    return rf"</(?i:{tag})\s*+>"


def _skip_until_pattern(stop_pattern: str) -> str:
    """Build a regex that consumes text and complete tags until ``stop_pattern`` matches."""
    return f"(?:(?!{stop_pattern})(?:{_ANY_TAG}|(?s:.)))*+"
