"""Interpolated modified Kneser-Ney language models (Chen and Goodman, 1998) over UTF-8 bytes.

Byte-level models need no tokenizer and have no out-of-vocabulary symbols in any script. Each n-gram
is packed into one integer, with its last byte least significant, so Spark can derive contexts and
lower orders with shifts and masks. All n-grams are counted, without pruning. A single table holds
any number of models, identified by ``model_id``.

A model is stored as sorted hash keys with one weight each: the log backoff weight for a context,
and the log ratio of interpolated to backoff probability for an n-gram. Scoring a byte thus reduces
to summing its matching weights, wherever they are stored. Texts are therefore scored in one scan
and never shuffled: the most frequent entries are broadcast, up to a limit, and only keys missing
from the broadcast are joined to the remaining entries on the executors.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    log,
    log1p,
    log2,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
)

from moodtape.execution import materialize, working_tables
from moodtape.llm.arrays import flatten_bytes, mix64, sizes_to_offsets, runs
from moodtape.llm.batches import (
    Batches,
    Columns,
    iter_chunks,
    columns_of,
    map_partitions,
    columns_to_numpy,
    scan_with_broadcast_blocks,
)
from moodtape.operators.skew import join_lookup

MAX_ORDER = 7
ENTRIES_PER_ARRAY = 2**16
# At 12 bytes per entry, the broadcast takes 100 MB in each Python worker.
BROADCAST_ENTRIES = 2**23
# Fallback discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

_UNIFORM_PROBABILITY = 1 / 256
_SORT_BUFFER_BYTES = 6 * 2**20
_CHUNK_BYTES = 800 * 2**10
_MAX_COUNTS_IN_MEMORY = 1_500_000
_SCORE_SCHEMA = (
    "doc_id long, row_key long, log_probability double, rare_keys array<long>"
)


@dataclass(frozen=True)
class NgramModels:
    """Fitted models, stored in ``arrays`` as sorted ``keys`` and ``weights`` per ``hash_range``.

    Entries that exceed the broadcast limit are stored in rows flagged ``is_rare``.
    """

    arrays: DataFrame
    has_rare: bool
    order: int

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        order: int = 5,
        broadcast_entries: int = BROADCAST_ENTRIES,
    ) -> NgramModels:
        """Fit one model per ``model_id`` on its ``text`` rows. Neither column may be null.

        At most ``broadcast_entries`` are collected and broadcast. The limit does not affect scores.
        """
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 1 to {MAX_ORDER}")
        with working_tables(texts.sparkSession) as persist:
            count_ngrams = partial(_count_partition, order=order)
            partial_counts = map_partitions(
                texts.select("model_id", "text"),
                count_ngrams,
                "model_id long, gram long, count long",
            )
            counts = persist(
                partial_counts.groupBy("model_id", "gram").agg(
                    F.sum("count").alias("count")
                )
            )
            counts = persist(_with_lower_orders(counts, order))
            discounted = persist(
                _apply_discounts(counts, persist(_estimate_discounts(counts)))
            )
            n_entries, rare_tier = _size_and_rare_tier(discounted, broadcast_entries)
            weights = _interpolate_weights(discounted, order).withColumn(
                "is_rare", _frequency_tier("uses") <= rare_tier
            )
            schema = "key long, weight float, is_rare boolean"
            entries = map_partitions(
                weights.drop("uses"), partial(map, _with_ngram_keys), schema
            )
            return cls(
                materialize(_sorted_arrays(entries, n_entries)), rare_tier >= 0, order
            )

    def log_probabilities(self, texts: DataFrame) -> DataFrame:
        """Compute the natural ``log_probability`` of each ``text`` under its ``model_id``'s model.

        Returns one row per distinct ``doc_id`` and ``row_key``. An empty text scores 0, and a
        model with no training text assigns uniform probability to all bytes.
        """
        texts = texts.select("doc_id", "row_key", "model_id", "text")

        def score_texts(broadcast: Broadcast) -> DataFrame:
            return map_partitions(
                texts, lambda batches: broadcast.value.score(batches), _SCORE_SCHEMA
            )

        scores = scan_with_broadcast_blocks(
            texts.sparkSession, [self._common_entries()], score_texts
        )
        terms = scores.select(
            "doc_id", "row_key", "log_probability", lit(1).alias("repeats")
        )
        if self.has_rare:
            rare_entries = self.arrays.filter("is_rare").select(
                inline(arrays_zip("keys", "weights"))
            )
            lookup_keys = scores.select(
                "doc_id", "row_key", explode("rare_keys").alias("key")
            )
            # Large groups of duplicate texts look up the same keys, which skews the join.
            matches = join_lookup(
                lookup_keys, rare_entries.toDF("key", "weight"), ["key"]
            )
            terms = terms.union(matches.select("doc_id", "row_key", "weight", lit(0)))
        total = F.sum("log_probability") / F.sum("repeats")
        return terms.groupBy("doc_id", "row_key").agg(total.alias("log_probability"))

    def _common_entries(self) -> _CommonEntries:
        table = self.arrays.filter(~col("is_rare")).toArrow().sort_by("hash_range")
        keys, weights = (
            table[name].combine_chunks().flatten().to_numpy()
            for name in ("keys", "weights")
        )
        return _CommonEntries(keys, weights, self.has_rare, self.order)


class _CommonEntries(NamedTuple):
    """The most frequent model entries, including the context and suffix of each included n-gram."""

    keys: np.ndarray
    weights: np.ndarray
    has_rare: bool
    order: int

    def score(self, batches: Batches) -> Iterator[Columns]:
        """Yield each text's log probability from these entries and the rare keys to look up."""
        for model_id, chunk in _iter_chunks_by_model(batches):
            model_ids = np.array([model_id])
            ngrams, offsets = _extract_ngrams(chunk["text"], self.order)
            weights, is_known = self._summed(model_ids, ngrams, self.order)
            sizes = np.diff(offsets)
            weight_sums = np.where(
                sizes > 0, np.add.reduceat(np.append(weights, 0.0), offsets[:-1]), 0.0
            )
            missing_positions = np.flatnonzero(~is_known & self.has_rare)
            yield {
                **columns_of(chunk),
                "log_probability": weight_sums + sizes * math.log(_UNIFORM_PROBABILITY),
                "rare_keys": self._lacking(
                    model_ids, ngrams, missing_positions, offsets
                ),
            }

    def _summed(
        self, model_ids: np.ndarray, ngrams: np.ndarray, order: int
    ) -> tuple[np.ndarray, ...]:
        """Return summed n-gram, context and lower-order weights, and a mask of known n-grams."""
        encoded = pa.array(ngrams).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy()
        weights, is_known = self._found(_ngram_keys(model_ids, order, distinct))
        weights += self._found(_ngram_keys(model_ids, -order, distinct >> 8))[0]
        if order > 1:
            weights += self._summed(model_ids, distinct & _mask(order - 1), order - 1)[
                0
            ]
        return weights.take(indices), is_known.take(indices)

    def _lacking(
        self,
        model_ids: np.ndarray,
        ngrams: np.ndarray,
        positions: np.ndarray,
        offsets: np.ndarray,
    ) -> pa.Array:
        """Return, per text, the missing keys needed to score its n-grams at ``positions``."""
        missing = []
        for order in range(self.order, 0, -1):
            suffixes = ngrams[positions] & _mask(order)
            keys = np.array(
                [
                    _ngram_keys(model_ids, order, suffixes),
                    _ngram_keys(model_ids, -order, suffixes >> 8),
                ]
            )
            is_missing = ~self._found(keys.ravel())[1].reshape(keys.shape)
            missing.append(
                [np.array([positions, positions])[is_missing], keys[is_missing]]
            )
            positions = positions[is_missing[0]]
        positions, keys = np.hstack(missing)
        row_indices = np.searchsorted(offsets, positions, "right") - 1
        sizes = np.bincount(row_indices, minlength=len(offsets) - 1)
        return pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), keys[np.argsort(row_indices, kind="stable")]
        )

    def _found(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's weight (0 if missing) and a mask of the keys found."""
        weights = np.zeros(len(keys))
        is_known = np.zeros(len(keys), bool)
        if len(self.keys):
            sort_indices = np.argsort(keys)
            positions = np.searchsorted(self.keys, keys[sort_indices]).clip(
                max=len(self.keys) - 1
            )
            is_known[sort_indices] = self.keys[positions] == keys[sort_indices]
            weights[sort_indices] = self.weights[positions]
        return weights * is_known, is_known


def _mask(order: int) -> int:
    return 256**order - 1


def _ngram_keys(
    model_ids: np.ndarray, signed_orders: np.ndarray | int, ngrams: np.ndarray
) -> np.ndarray:
    """Hash entries to lookup keys. Orders are positive for n-grams, negated for their contexts."""
    return mix64(mix64(model_ids).view(np.int64) ^ (signed_orders << 56 | ngrams)).view(
        np.int64
    )


def _with_ngram_keys(batch: pa.RecordBatch) -> Columns:
    return {
        **columns_of(batch),
        "key": _ngram_keys(*columns_to_numpy(batch, "model_id", "kind", "gram")),
    }


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Extract the n-gram ending at each byte, left-padding texts with 0xFF (unused in UTF-8)."""
    content, offsets = flatten_bytes(texts)
    padded = np.concatenate([np.zeros(7, np.uint8), content, np.zeros(1, np.uint8)])
    ngrams = np.ndarray(len(content), ">i8", padded, strides=(1,)) & _mask(order)
    for prefix_length in range(1, order):
        positions = offsets[:-1] + prefix_length - 1
        ngrams[positions[positions < offsets[1:]]] |= _mask(order) - _mask(
            prefix_length
        )
    return ngrams, offsets


def _iter_chunks_by_model(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in iter_chunks(batches, chunk_bytes=_SORT_BUFFER_BYTES):
        (model_ids,) = columns_to_numpy(batch, "model_id")
        for model_id in np.unique(model_ids):
            for chunk in iter_chunks(
                [batch.filter(model_ids == model_id)], chunk_bytes=_CHUNK_BYTES
            ):
                yield int(model_id), chunk


def _frequency_tier(uses: str) -> Column:
    """Bucket a frequency column into log-scale tiers: four per doubling, so at most 256."""
    return floor(4 * log2(uses))


def _size_and_rare_tier(
    discounted: DataFrame, broadcast_entries: int
) -> tuple[int, int]:
    """Return the entry count and the highest tier over the broadcast limit (-1 if all fit)."""
    tiers = array(
        _frequency_tier("uses"),
        when(col("leads_context"), _frequency_tier("context_uses")),
    )
    tier_sizes = (
        discounted.select(explode(tiers).alias("tier")).dropna().groupBy("tier").count()
    )
    tier_sizes = dict(sorted(tier_sizes.collect(), reverse=True))
    cumulative_sizes = zip(tier_sizes, accumulate(tier_sizes.values()))
    rare_tier = next(
        (tier for tier, size in cumulative_sizes if size > broadcast_entries), -1
    )
    return sum(tier_sizes.values()), rare_tier


def _sorted_arrays(entries: DataFrame, n_entries: int) -> DataFrame:
    """Group entries into sorted arrays by hash range. Uniform hashing bounds each array's size."""
    bits = max(n_entries // ENTRIES_PER_ARRAY, 1).bit_length()
    return (
        entries.groupBy("is_rare", shiftright("key", 64 - bits).alias("hash_range"))
        .agg(sort_array(collect_list(struct("key", "weight"))).alias("entries"))
        .select("is_rare", "hash_range", "entries.key", "entries.weight")
        .toDF("is_rare", "hash_range", "keys", "weights")
    )


def _count_partition(batches: Batches, order: int) -> Iterator[Columns]:
    """Pre-aggregate n-gram counts within the partition to avoid shuffling every occurrence."""
    counts_by_model: dict[int, np.ndarray] = defaultdict(
        lambda: np.empty((2, 0), np.int64)
    )

    def flush() -> Iterator[Columns]:
        while counts_by_model:
            model_id, (ngrams, counts) = counts_by_model.popitem()
            yield {
                "model_id": np.full(len(ngrams), model_id),
                "gram": ngrams,
                "count": counts,
            }

    for model_id, chunk in _iter_chunks_by_model(batches):
        chunk_counts = np.unique(
            _extract_ngrams(chunk["text"], order)[0], return_counts=True
        )
        combined = np.hstack([counts_by_model[model_id], chunk_counts])
        ngrams, counts = combined[:, np.argsort(combined[0], kind="stable")]
        starts, _ = runs(ngrams)
        counts_by_model[model_id] = np.array(
            [ngrams[starts], np.add.reduceat(counts, starts)]
        )
        if (
            sum(model_counts.shape[1] for model_counts in counts_by_model.values())
            > _MAX_COUNTS_IN_MEMORY
        ):
            yield from flush()
    yield from flush()


def _suffix(order: Column) -> Column:
    return col("gram").bitwiseAND(lit([_mask(n) for n in range(MAX_ORDER + 1)])[order])


def _with_lower_orders(counts: DataFrame, order: int) -> DataFrame:
    """Add lower-order n-grams with continuation counts (the number of distinct preceding bytes).

    ``uses`` holds the raw occurrence count for n-grams of every order.
    """
    higher_order = col("longer")
    continuations = (
        counts.withColumn("longer", explode(lit(list(range(1, order + 1)))))
        .filter(higher_order > 1)
        .groupBy("model_id", "longer", _suffix(higher_order).alias("gram"))
        .agg(F.sum("count").alias("uses"))
        .groupBy(
            "model_id",
            (higher_order - 1).alias("order"),
            _suffix(higher_order - 1).alias("gram"),
        )
        .agg(F.count("*").alias("count"), F.sum("uses").alias("uses"))
    )
    top_order_counts = counts.withColumns({"order": lit(order), "uses": col("count")})
    return continuations.unionByName(top_order_counts)


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the three discounts for each model and order from the counts of counts."""
    counts_of_counts = {k: count_if(col("count") == k) for k in (1, 2, 3, 4)}
    scale = try_divide(
        counts_of_counts[1], counts_of_counts[1] + 2 * counts_of_counts[2]
    )

    def estimate_discount(k: int, default: float) -> Column:
        discount = k - (k + 1) * scale * try_divide(
            counts_of_counts[k + 1], counts_of_counts[k]
        )
        return when((discount > 0) & (discount < k), discount).otherwise(default)

    return counts.groupBy("model_id", "order").agg(
        array(*map(estimate_discount, (1, 2, 3), DEFAULT_DISCOUNTS)).alias("discounts")
    )


def _apply_discounts(counts: DataFrame, discounts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (``own``) and its context's ``backoff``."""
    count = col("count")
    discount = col("discounts")[least(count, lit(3)).cast("int") - 1]
    context_window = Window.partitionBy("model_id", "order", shiftright("gram", 8))
    total = F.sum("count").over(context_window)
    return join_lookup(counts, discounts, ["model_id", "order"]).select(
        "model_id",
        "order",
        "gram",
        "uses",
        F.sum("uses").over(context_window).alias("context_uses"),
        ((count - discount) / total).alias("own"),
        (F.sum(discount).over(context_window) / total).alias("backoff"),
        (col("gram") == F.min("gram").over(context_window)).alias("leads_context"),
    )


def _interpolate_weights(discounted: DataFrame, top_order: int) -> DataFrame:
    """Interpolate each order in turn and compute additive weights for all n-grams and contexts."""
    backoff_prob = col("backoff") * col("lower")
    levels = [
        discounted.filter(col("order") == 1).withColumn(
            "lower", lit(_UNIFORM_PROBABILITY)
        )
    ]
    for order in range(2, top_order + 1):
        lower_order_probs = levels[-1].select(
            "model_id", "gram", col("own") + backoff_prob
        )
        level = (
            discounted.filter(col("order") == order)
            .withColumn("suffix", col("gram").bitwiseAND(_mask(order - 1)))
            .join(
                lower_order_probs.toDF("model_id", "suffix", "lower"),
                ["model_id", "suffix"],
            )
        )
        levels.append(level.drop("suffix"))

    def build_entry(
        signed_order: Column, ngram: Column, weight: Column, uses: str
    ) -> Column:
        schema = "struct<kind: long, gram: long, weight: float, uses: long>"
        return struct(signed_order, ngram, weight, uses).cast(schema)

    ngram_entry = build_entry(
        col("order"), col("gram"), log1p(col("own") / backoff_prob), "uses"
    )
    context_entry = build_entry(
        -col("order"), shiftright("gram", 8), log("backoff"), "context_uses"
    )
    entries = array_compact(
        array(ngram_entry, when(col("leads_context"), context_entry))
    )
    return reduce(DataFrame.unionByName, levels).select("model_id", inline(entries))
