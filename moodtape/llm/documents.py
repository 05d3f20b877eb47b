"""Read corpus tables and join filter and edit decisions back to their source rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def whole_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, the sanitized text and any extra columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), whole_text(), *extra_cols
    )


def row_key(*extra_cols: str) -> Column:
    """Return a content hash that distinguishes rows with a null or duplicate ``doc_id``."""
    return xxhash64(whole_text(), *extra_cols).alias("row_key")


def exclude_documents(
    docs: DataFrame, exclusions: DataFrame, join_key: Column
) -> DataFrame:
    """Anti-join ``docs`` against ``exclusions`` on ``doc_id`` and ``join_key``."""
    return _join_decisions(docs, exclusions, join_key, "anti").select("document.*")


def with_edited_text(
    docs: DataFrame, edits: DataFrame, apply_edit: Callable[[Column, Column], Column]
) -> DataFrame:
    """Replace each text with ``apply_edit(text, edit)``.

    Expects at most one ``edit`` per ``doc_id`` and ``row_key``. Rows without an edit are unchanged.
    For edited rows, ``n_chars`` is recomputed if the column is present.
    """
    is_edited = col("edit").isNotNull()
    document = col("document")
    new_text = apply_edit(
        when(is_edited, make_valid_utf8(document["text"])), col("edit")
    )
    updated_document = document.withField("text", col("new_text"))
    if "n_chars" in docs.columns:
        length = F.length("new_text").cast(docs.schema["n_chars"].dataType)
        updated_document = updated_document.withField("n_chars", length)
    return (
        _join_decisions(docs, edits, row_key(), "left")
        .withColumn("new_text", new_text)
        .select(when(is_edited, updated_document).otherwise(document).alias("document"))
        .select("document.*")
    )


def _join_decisions(
    docs: DataFrame, decisions: DataFrame, join_key: Column, how: str
) -> DataFrame:
    """Join documents to decisions, nesting document columns in a struct to avoid name conflicts."""
    keyed_docs = docs.select(struct("*").alias("document"), join_key.alias("own_key"))
    is_same_id = col("document.doc_id").eqNullSafe(col("doc_id"))
    return keyed_docs.join(
        decisions, is_same_id & (col("own_key") == col("row_key")), how
    )
