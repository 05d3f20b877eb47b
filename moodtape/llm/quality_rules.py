"""Filter low-quality documents using count heuristics and per-language perplexity thresholds."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, percentile, pmod, try_divide, xxhash64

from moodtape.execution import materialize
from moodtape.llm.arrays import Words, flatten_bytes
from moodtape.llm.batches import Columns, map_chunks
from moodtape.llm.documents import (
    select_id_and_text,
    row_key,
    whole_text,
    exclude_documents,
)
from moodtape.llm.ngram_model import BROADCAST_ENTRIES, NgramModels
from moodtape.operators.skew import join_lookup

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_BAND_COLUMNS = ("band_low", "band_high")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Each language's accepted band is centred on its median log perplexity. It extends to either side
    by ``band_spreads`` interquartile ranges or ``least_margin`` times the median, whichever is
    larger. Both statistics are computed over the language's documents that pass the count checks.

    By default all languages share a model, so quotations in another language are not penalized.
    With ``model_per_language``, text that isn't in its declared language is rejected too. Raising
    ``broadcast_entries`` uses more memory and leaves fewer model entries to join, without affecting
    the results.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    order: int = 5
    model_per_language: bool = False
    band_spreads: float = 4.0
    least_margin: float = 0.25
    broadcast_entries: int = BROADCAST_ENTRIES


def text_counts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``lang`` and text counts per row (all zero for null text).

    Words are split on ASCII whitespace and lines on LF. ``word_chars`` counts code points in words,
    ``n_symbols`` counts characters in ``#*$%&|<>``, ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, ``n_repeat_words`` counts words in trigrams that occur more than once
    in the text, and ``n_spelled_words`` counts words containing a letter or digit.
    """
    counts_schema = ", ".join(
        f"{name} long" for name in (*_COUNT_COLUMNS, "n_spelled_words")
    )
    texts = select_id_and_text(docs, row_key("lang"), F.col("lang").cast("string"))
    return map_chunks(
        texts, _count_chunk, f"doc_id long, row_key long, lang string, {counts_schema}"
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's text counts, log perplexity, and ``base_failed`` and ``kept`` flags.

    ``base_failed`` flags rows with too few words or too many repeated words. Any other row is kept
    if its ``log_perplexity`` is within its language's band, bounds included: garbled text and markup
    fall above the band, and filler text below it. Log perplexity is in nats per word containing a
    letter or digit; a text with no such words has a null value and is rejected. A null ``lang`` is
    treated as a separate language, and rows with a null or duplicate id are evaluated normally.

    Texts are hashed into two folds, and each fold is scored by the model trained on the other. This
    prevents leakage: no text is scored by a model trained on it or on its exact duplicates.
    """
    scores = _log_probabilities(docs, rules).toDF(
        "scored_id", "scored_key", "log_probability"
    )
    is_same_id = F.col("doc_id").eqNullSafe(F.col("scored_id"))
    join_condition = is_same_id & (F.col("row_key") == F.col("scored_key"))
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    metric_cols = {
        "base_failed": (F.col("n_words") < rules.min_words) | is_repetitive,
        "log_perplexity": F.round(
            try_divide(-F.col("log_probability"), "n_spelled_words"), 2
        ),
        "language": xxhash64("lang"),
    }
    metrics = text_counts(docs).join(scores, join_condition).withColumns(metric_cols)
    metrics = materialize(
        metrics.select("doc_id", "row_key", *_COUNT_COLUMNS, *metric_cols)
    )

    in_band = F.col("log_perplexity").between(F.col("band_low"), F.col("band_high"))
    is_accepted = (~F.col("base_failed") & in_band).eqNullSafe(True).alias("kept")
    return join_lookup(
        metrics,
        materialize(_compute_language_bands(metrics, rules)),
        ["language"],
        "left",
    ).select(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        is_accepted,
        "log_perplexity",
        *_BAND_COLUMNS,
        "row_key",
    )


def drop_low_quality_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_quality`` marks as ``kept``."""
    rejected = (
        evaluate_quality(docs, rules).filter(~F.col("kept")).select("doc_id", "row_key")
    )
    return exclude_documents(docs, rejected, row_key("lang"))


def _log_probabilities(docs: DataFrame, rules: QualityRules) -> DataFrame:
    group_cols = ["lang"] * rules.model_per_language
    fold = pmod(xxhash64(whole_text()), lit(2))
    train_model_id, score_model_id = (
        xxhash64(*group_cols, col).alias("model_id") for col in (fold, 1 - fold)
    )
    models = NgramModels.fit(
        docs.select(whole_text(), train_model_id), rules.order, rules.broadcast_entries
    )
    return models.log_probabilities(
        select_id_and_text(docs, row_key("lang"), score_model_id)
    )


def _compute_language_bands(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each language's accepted log perplexity band from exact quartiles.

    The values are rounded, so the aggregation state for each language is a small histogram.
    """
    q1, median, q3 = (F.col("quartiles")[i] for i in range(3))
    margin = greatest(rules.band_spreads * (q3 - q1), rules.least_margin * median)
    return (
        metrics.filter(~F.col("base_failed"))
        .groupBy("language")
        .agg(percentile("log_perplexity", [0.25, 0.5, 0.75]).alias("quartiles"))
        .select("language", median - margin, median + margin)
        .toDF("language", *_BAND_COLUMNS)
    )


def _count_chunk(chunk: pa.RecordBatch) -> Columns:
    texts = chunk["text"]
    words = Words.of(texts)

    def sum_per_text(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, weights, len(texts)).astype(np.int64)

    def sum_over_words(vocab_values: pa.Array) -> np.ndarray:
        return sum_per_text(
            words.rows, vocab_values.to_numpy(zero_copy_only=False)[words.ids]
        )

    content, offsets = flatten_bytes(texts)
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    line_rows = pc.list_parent_indices(lines_per_text).to_numpy()
    line_ids = lines.dictionary_encode().indices.to_numpy()
    is_duplicate_line = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    is_duplicate_line[np.unique(line_rows << 32 | line_ids, return_index=True)[1]] = (
        False
    )
    return {
        "n_words": words.counts,
        "word_chars": sum_over_words(pc.utf8_length(words.vocabulary)),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_IS_SYMBOL.take(content)), offsets)
        ),
        "n_dup_lines": sum_per_text(line_rows, is_duplicate_line),
        "n_repeat_words": sum_per_text(words.rows, words.in_repeated_window(3)),
        "n_spelled_words": sum_over_words(
            pc.match_substring_regex(words.vocabulary, r"[\pL\pN]")
        ),
    }
