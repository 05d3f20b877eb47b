"""Score document quality with a k-nearest-neighbour classifier in a latent semantic space.

Each text is a bag of hashed terms from three feature groups: words, character shape trigrams, and
counts of repeated and non-repeated words. The space comes from a truncated SVD of the labelled
texts' TF-IDF matrix. The labelled vectors are broadcast, and documents are scored against all of
them by exact search, one block at a time. No text is shuffled.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col

from moodtape.llm.arrays import (
    Words,
    to_binary_array,
    flatten_bytes,
    string_hashes,
    window_hashes,
)
from moodtape.llm.batches import Columns, map_chunks
from moodtape.llm.documents import select_id_and_text
from moodtape.llm.sampling import sample_by_hash

MAX_EXAMPLES = 8192

_BUCKET_BITS = 9
_NUM_TERMS = 2 * 2**_BUCKET_BITS + 2
# Word features mostly capture language and topic, so they get less weight than structural features.
_WORD_WEIGHT = np.float32(0.5)
_BLOCK_ROWS = 256
_SHAPES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_letters + string.digits).encode() + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
)


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN model: the latent projection, and the training examples' unit vectors and labels."""

    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        dimensions: int = 24,
        max_examples: int = MAX_EXAMPLES,
    ) -> NeighbourModel:
        """Fit on the documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

        At most ``max_examples`` are sampled by id hash, which bounds the data collected to the
        driver (4 KB per example) and broadcast. Null ids, null labels and labels with no matching
        document are ignored. Multiple labels for an id are averaged; if an id has multiple texts,
        only one is used.
        """
        labelled = (
            labels.filter(col("label").isin(0, 1))
            .groupBy("doc_id")
            .agg(avg("label").alias("label"))
            .join(docs.select("doc_id"), "doc_id", "semi")
        )
        sampled_labels = sample_by_hash(labelled, max_examples, "doc_id")

        def vectorize_chunk(chunk: pa.RecordBatch) -> Columns:
            term_freqs = _term_frequencies(chunk["text"])
            return {
                "terms": to_binary_array(
                    term_freqs.ravel(), np.arange(len(term_freqs) + 1) * _NUM_TERMS
                )
            }

        texts = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
        examples = (
            map_chunks(
                texts, vectorize_chunk, "doc_id long, label double, terms binary"
            )
            .groupBy("doc_id", "label")
            .agg(F.min("terms").alias("terms"))
            .toArrow()
            .sort_by("doc_id")
        )
        content, _ = flatten_bytes(examples["terms"].combine_chunks())
        term_freqs = content.view(np.float32).reshape(-1, _NUM_TERMS)
        idf = (
            np.log(
                (1 + len(term_freqs)) / (1 + np.count_nonzero(term_freqs, axis=0)),
                dtype=np.float32,
            )
            + 1
        )
        tfidf = _normalize_rows(term_freqs * idf)
        _, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
        axes = eigenvectors[:, ::-1][:, : min(dimensions, len(term_freqs))].copy()
        example_labels = examples["label"].to_numpy().astype(np.float32)
        return cls(idf, axes, _normalize_rows(tfidf @ axes), example_labels)

    def score(self, docs: DataFrame, neighbours: int = 9) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 for every row, based only on its text.

        The score is the mean label of the nearest examples, weighted by inverse cosine distance.
        Examples tied with the k-th nearest are included. Null or empty texts and rows with a null
        or duplicate id are scored normally. A model with no training examples returns 0.5.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_chunk(chunk: pa.RecordBatch) -> Columns:
            starts = range(0, chunk.num_rows, _BLOCK_ROWS)
            blocks = (chunk["text"].slice(start, _BLOCK_ROWS) for start in starts)
            return {
                "score": np.hstack(
                    [broadcast_model.value.vote(texts, neighbours) for texts in blocks]
                )
            }

        return map_chunks(
            select_id_and_text(docs), score_chunk, "doc_id long, score double"
        )

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Project each text to a unit vector in the latent space."""
        return _normalize_rows((_term_frequencies(texts) * self.idf) @ self.axes)

    def vote(self, texts: pa.Array, neighbours: int) -> np.ndarray:
        """Score a block of texts by a distance-weighted vote of their nearest neighbours."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        similarities = self.embed(texts) @ self.vectors.T
        kth = max(len(self.labels) - neighbours, 0)
        rows, neighbour_indices = np.nonzero(
            similarities >= np.partition(similarities, kth, axis=1)[:, kth, None]
        )
        weights = 1 / (1.01 - similarities[rows, neighbour_indices].astype(float))
        return np.bincount(
            rows, weights * self.labels[neighbour_indices]
        ) / np.bincount(rows, weights)


def _term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return square-root term counts, normalized so that each feature group has a fixed weight."""

    def vectorize_terms(
        rows: np.ndarray, terms: np.ndarray, num_buckets: int
    ) -> np.ndarray:
        counts = np.bincount(
            rows * num_buckets + terms.view(np.int64),
            minlength=len(texts) * num_buckets,
        )
        return _normalize_rows(
            np.sqrt(counts.reshape(-1, num_buckets), dtype=np.float32)
        )

    words = Words.of(texts)
    word_buckets = string_hashes(pc.utf8_lower(words.vocabulary)) >> 64 - _BUCKET_BITS

    content, offsets = flatten_bytes(texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    in_same_text = rows[:-2] == rows[2:]
    shape_buckets = (
        window_hashes(_SHAPES.take(content), 3)[in_same_text] >> 64 - _BUCKET_BITS
    )

    # Count one extra non-repeated word per text so that empty texts get a non-zero vector.
    repeat_flags = np.append(
        words.in_repeated_window(3), np.zeros(len(texts), np.int64)
    )
    return np.hstack(
        [
            vectorize_terms(words.rows, word_buckets[words.ids], 2**_BUCKET_BITS)
            * _WORD_WEIGHT,
            vectorize_terms(rows[2:][in_same_text], shape_buckets, 2**_BUCKET_BITS),
            vectorize_terms(
                np.append(words.rows, np.arange(len(texts))), repeat_flags, 2
            ),
        ]
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
