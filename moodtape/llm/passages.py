"""Detect passages that are exact or near duplicates of a passage in an earlier document.

1. Reduce each document's word shingles to compact windows under several hash functions.
2. Each window whose min-hash appears in other documents votes for that hash's first occurrence. A
   passage in a million documents therefore produces a million votes, with no pairwise join.
3. Run an interval join over each document's windows to find passages with enough agreeing votes.
4. Verify these candidates against their source, shingle by shingle.
5. Votes can point to a document that contains only part of a passage, so match the remaining
   passages that are shared under every hash function against each other by full content hash.
6. Compare the other unmatched passages with enough shared min-hashes against earlier passages that
   share one of their rarest shingles, earliest first, until one matches or none is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    expr,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    row_number,
    rpad,
    struct,
    substr,
    substring,
    when,
)

from moodtape.execution import Materializer, materialize, working_tables
from moodtape.llm.arrays import (
    Words,
    to_binary_array,
    flatten_bytes,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    runs,
    string_hashes,
    window_hashes,
)
from moodtape.llm.batches import (
    Batches,
    Columns,
    iter_chunks,
    map_chunks,
    map_partitions,
    columns_to_numpy,
    rebatch_by_key,
)
from moodtape.llm.compact_windows import Forest
from moodtape.llm.documents import select_id_and_text, row_key, with_edited_text
from moodtape.llm.holders import Postings, map_with_postings
from moodtape.operators.skew import fan_out_join, join_lookup

_WORD_BYTES = 4
_RANK_BATCH_SIZE = 20_000
# Runs compared passage by passage are split at multiples of this and processed in small chunks.
_SECTION_SIZE = 128
_PAIR_CHUNK_BYTES = 2**16
# Factor by which the limit on sources per shingle grows with each pass.
_SOURCE_LIMIT_GROWTH = 16
# Whether a window's document is the only, the first or a later one in its batch with that min-hash.
_ALONE, _LEADS, _FOLLOWS = range(3)

_MATCH_SCHEMA = "doc_id long, first int, passages int, source_doc_id long, shift int, similarity double"
# A run's similarity is null unless it matches a source. A near duplicate may be the first occurrence
# of its exact wording, so only exact-match runs store just the words of their first passage.
_RUN_SCHEMA = f"{_MATCH_SCHEMA}, is_likely boolean, words binary"


@dataclass(frozen=True)
class SearchConfig:
    """Match thresholds and MinHash parameters for duplicate passage detection.

    Two passages of ``min_words`` words match if they share their first and last shingles and their
    shingle multisets have a Jaccard similarity of at least ``min_similarity``. They are compared if
    at least ``min_votes`` of ``hash_functions`` min-hashes agree. With the defaults, candidate
    recall is 97% at the threshold, and a longer duplicate has that probability at each position.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    hash_functions: int = 4
    min_votes: int = 2

    @property
    def span(self) -> int:
        """Number of shingles in a passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def slack(self) -> int:
        """Maximum unmatched shingles per passage, which also bounds how far edits shift the rest."""
        return int(self.span * (1 - self.min_similarity) / (1 + self.min_similarity))

    @property
    def overhang(self) -> int:
        """A run's word count, including a ``slack`` margin at each end, minus its passage count."""
        return self.min_words - 1 + 2 * self.slack


def find_repeated_passages(
    docs: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one row per maximal run of matching passages between a document and an earlier one.

    The words from ``start_word`` up to ``end_word`` of ``doc_id`` duplicate those of
    ``source_doc_id`` starting at ``source_start_word``. ``similarity`` is the minimum over the
    passages in the run. Words are split on ASCII whitespace, indexed from 0, and compared after
    ASCII lowercasing.

    The document with the smallest id that contains a passage appears only as its source. Null,
    empty and short texts, null ids, and duplicates within a single id produce no rows.
    """
    texts = select_id_and_text(docs).filter(col("doc_id").isNotNull())
    with working_tables(docs.sparkSession) as persist:
        with working_tables(docs.sparkSession) as persist_temp:
            windows = persist_temp(_shared_windows(texts, search))
            sources = persist_temp(_first_occurrences(windows, "signature", "place"))
            candidates = persist(
                _find_candidate_runs(
                    join_lookup(windows, sources, ["signature"]), search
                )
            )
        compared = persist(_verify_candidates(candidates, texts, search))
        is_verbatim = col("similarity").eqNullSafe(1)
        remaining = persist(
            _with_verbatim_repeats(compared.filter(~is_verbatim), search)
        )
        matches = compared.filter(col("similarity").isNotNull()).union(
            remaining.filter(is_verbatim)
        )
        boundaries = persist(_run_boundaries(matches.filter(is_verbatim)))
        distinct_passages = (
            remaining.filter(~is_verbatim).select(boundaries.columns).union(boundaries)
        )
        fuzzy_matches = _find_fuzzy_repeats(distinct_passages, search, persist)
        matches = reduce(
            DataFrame.unionByName, fuzzy_matches, matches.drop("is_likely", "words")
        )
        return materialize(_merge_runs(matches, search))


def drop_repeated_passages(
    docs: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return all rows of ``docs`` with duplicate passages and their trailing whitespace removed.

    Rows whose id maps to multiple distinct texts are left unchanged.
    """
    spans_agg = collect_list(struct("start_word", "end_word")).alias("edit")
    unambiguous_ids = (
        docs.groupBy("doc_id")
        .agg(F.min(row_key()).alias("row_key"), F.max(row_key()).alias("other_key"))
        .filter(col("row_key") == col("other_key"))
    )
    edits = (
        find_repeated_passages(docs, search)
        .groupBy("doc_id")
        .agg(spans_agg)
        .join(unambiguous_ids, "doc_id")
    )

    def remove_spans(text: Column, spans: Column) -> Column:
        def is_outside_spans(_: Column, index: Column) -> Column:
            return ~exists(
                spans, lambda span: (index > span.start_word) & (index <= span.end_word)
            )

        # The first token is a placeholder that carries any leading whitespace and is never removed.
        tokens = regexp_extract_all(concat(lit("- "), text), lit(r"\S+\s*"), 0)
        return substr(array_join(F.filter(tokens, is_outside_spans), ""), lit(3))

    return with_edited_text(docs, edits, remove_spans)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    return string_hashes(words.vocabulary).astype("<u4")[words.ids], sizes_to_offsets(
        words.counts
    )


def _hash_document_words(texts: DataFrame) -> DataFrame:
    def hash_chunk(chunk: pa.RecordBatch) -> Columns:
        return {"words": to_binary_array(*_word_hashes(chunk["text"]))}

    return map_chunks(texts, hash_chunk, "doc_id long, words binary")


def _shared_windows(texts: DataFrame, search: SearchConfig) -> DataFrame:
    """Return the windows whose min-hash (``signature``) also occurs in another document."""
    schema = "signature long, doc_id long, place long, role byte"
    windows = map_partitions(
        texts, partial(map, partial(_windows, search=search)), schema
    )
    return _filter_shared_keys(windows, "signature")


def _filter_shared_keys(df: DataFrame, key: str) -> DataFrame:
    # Only a key's first document in each batch needs to be co-located with those of other batches.
    key_window = Window.partitionBy(key, when(col("role") == _FOLLOWS, col("doc_id")))
    has_multiple_docs = F.min("doc_id").over(key_window) < F.max("doc_id").over(
        key_window
    )
    is_shared = (col("role") != _ALONE) | has_multiple_docs
    return (
        df.withColumn("is_shared", is_shared)
        .filter("is_shared")
        .drop("is_shared", "role")
    )


def _window_encoding_shape(search: SearchConfig) -> tuple[int, ...]:
    """Return the shape that packs a window's pivot, end offsets and hash index into one integer."""
    return 2**31, search.span, search.span, search.hash_functions


def _windows(batch: pa.RecordBatch, search: SearchConfig) -> Columns:
    window_arrays = []
    for chunk in iter_chunks([batch]):
        words, offsets = _word_hashes(chunk["text"])
        shingles = window_hashes(words, search.shingle_words)
        forest = Forest(
            offsets, np.diff(offsets) - search.shingle_words + 1, search.span
        )
        for hash_index in range(search.hash_functions):
            shingles = mix64(shingles)
            rows, pivot, first, last = forest.windows(shingles)
            fields = (
                pivot,
                pivot - first,
                pivot - last,
                np.full_like(pivot, hash_index),
            )
            signatures = shingles[offsets[rows] + pivot].view(np.int64)
            encoded_windows = np.ravel_multi_index(
                fields, _window_encoding_shape(search)
            )
            window_arrays.append(
                [signatures, chunk["doc_id"].to_numpy()[rows], encoded_windows]
            )
    signatures, ids, encoded_windows = np.hstack(window_arrays)
    roles = _assign_roles(signatures, ids)
    return {
        "signature": signatures,
        "doc_id": ids,
        "place": encoded_windows,
        "role": roles,
    }


def _assign_roles(signatures: np.ndarray, ids: np.ndarray) -> np.ndarray:
    by_signature = np.argsort(signatures)
    starts, sizes = runs(signatures[by_signature])
    min_id, max_id = np.empty((2, len(ids)), np.int64)
    min_id[by_signature] = np.repeat(
        np.minimum.reduceat(ids[by_signature], starts), sizes
    )
    max_id[by_signature] = np.repeat(
        np.maximum.reduceat(ids[by_signature], starts), sizes
    )
    return np.select([min_id == max_id, ids == min_id], [_ALONE, _LEADS], _FOLLOWS)


def _first_occurrences(df: DataFrame, key: str, position_col: str) -> DataFrame:
    """Return the first document and position, as ``source``, of each key in multiple documents."""
    first = F.min(struct("doc_id", position_col)).alias("source")
    last = F.max("doc_id").alias("last")
    return df.groupBy(key).agg(first, last).filter("last > source.doc_id").drop("last")


def _find_candidate_runs(votes: DataFrame, search: SearchConfig) -> DataFrame:
    """Find runs of passages with enough shared min-hashes, and any source their votes agree on.

    ``is_likely`` is set if a run has such a source or if all its min-hashes are shared.
    """
    votes = (
        votes.select("doc_id", "place", "source.doc_id", "source.place")
        .toDF("doc_id", "place", "source_doc_id", "source_place")
        .repartition("doc_id")
        .sortWithinPartitions("doc_id")
    )

    def join_intervals(batches: Batches) -> Iterator[Columns]:
        return (
            _agreeing_runs(batch, search) for batch in rebatch_by_key(batches, "doc_id")
        )

    schema = "doc_id long, first int, passages int, source_doc_id long, shift int, is_likely boolean"
    return map_partitions(votes, join_intervals, schema)


def _agreeing_runs(votes: pa.RecordBatch, search: SearchConfig) -> Columns:
    """Split documents at every window boundary and count the agreeing votes in each segment."""
    ids, encoded_windows, source_ids, encoded_source_windows = columns_to_numpy(
        votes, *votes.schema.names
    )
    pivot, to_first, to_last, hash_index = np.unravel_index(
        encoded_windows, _window_encoding_shape(search)
    )
    shifts = (
        np.unravel_index(encoded_source_windows, _window_encoding_shape(search))[0]
        - pivot
    )
    unique_ids, rows = np.unique(ids, return_inverse=True)
    endpoints = np.array([pivot - to_first, pivot - to_last + 1]) | rows << 32
    boundaries = np.unique(endpoints)
    begin, end = np.searchsorted(boundaries, endpoints)

    # Windows from the same hash function don't overlap, so a segment has at most one per function.
    covering = np.full((search.hash_functions, len(boundaries) - 1), -1)
    windows = np.repeat(np.arange(len(ids)), end - begin)
    covering[hash_index[windows], concat_ranges(begin, end - begin)] = windows
    source = source_ids[covering]
    shift = shifts[covering]
    is_vote = (covering >= 0) & (source != ids[covering])
    agreement = (source == source[:, None]) & (
        abs(shift - shift[:, None]) <= search.slack
    )
    vote_counts = (agreement & is_vote & is_vote[:, None]).sum(axis=0)
    top_vote = (vote_counts.argmax(axis=0), np.arange(len(boundaries) - 1))
    has_source = vote_counts[top_vote] >= search.min_votes
    source = source[top_vote] * has_source
    shift = shift[top_vote] * has_source

    is_likely = has_source | (covering >= 0).all(axis=0)
    is_candidate = is_likely | ((covering >= 0).sum(axis=0) >= search.min_votes)
    starts, sizes = runs(is_candidate, is_likely, has_source, source, shift)
    starts, sizes = starts[is_candidate[starts]], sizes[is_candidate[starts]]
    return {
        "doc_id": unique_ids[boundaries[starts] >> 32],
        "first": boundaries[starts] & 2**32 - 1,
        "passages": boundaries[starts + sizes] - boundaries[starts],
        "source_doc_id": pa.array(source[starts], mask=~has_source[starts]),
        "shift": shift[starts],
        "is_likely": is_likely[starts],
    }


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, search: SearchConfig
) -> DataFrame:
    """Split candidates into runs with equal similarity to their source, and unmatched runs."""

    def build_side(is_own: bool, id_col: str, start: Column) -> Column:
        fields = struct(lit(is_own), id_col, start)
        return fields.cast("struct<is_own: boolean, holder: long, at: int>")

    # Edits can shift the match for a first or last shingle outside the run, so excerpts have a margin.
    first = col("first")
    byte_offset = (col("at") - search.slack) * _WORD_BYTES
    sides = array(
        build_side(True, "doc_id", first),
        build_side(False, "source_doc_id", first + col("shift")),
    )
    # A shifted range can extend past either end of its source, so pad the out-of-bounds part.
    size = (col("passages") + search.overhang) * _WORD_BYTES
    left_pad_size = greatest(-byte_offset, lit(0))
    pad_byte = lit(b"\0")
    in_bounds_bytes = substring(
        "words", byte_offset + left_pad_size + 1, size - left_pad_size
    )
    excerpt = rpad(
        concat(rpad(lit(b""), left_pad_size, pad_byte), in_bounds_bytes), size, pad_byte
    )
    words = _hash_document_words(texts).withColumnRenamed("doc_id", "holder")
    # The join key can be skewed: one source may account for most of the candidates.
    pairs = (
        join_lookup(candidates.select("*", inline(sides)), words, ["holder"])
        .select(*candidates.columns, "is_own", excerpt.alias("excerpt"))
        .groupBy(*candidates.columns)
        .agg(
            F.max(when(col("is_own"), col("excerpt"))).alias("own"),
            F.max(when(~col("is_own"), col("excerpt"))).alias("other"),
        )
    )
    return map_chunks(pairs, partial(_verify_pairs, search=search), _RUN_SCHEMA, "own")


def _verify_pairs(pairs: pa.RecordBatch, search: SearchConfig) -> Columns:
    content, offsets = flatten_bytes(pairs["own"])
    source_content, _ = flatten_bytes(pc.coalesce(pairs["other"], pairs["own"]))
    words = content.view("<u4")
    source_words = source_content.view("<u4")
    ids, firsts, passage_counts, shifts = columns_to_numpy(
        pairs, "doc_id", "first", "passages", "shift"
    )
    rows = np.repeat(np.arange(len(ids)), passage_counts)
    passage_offsets = concat_ranges(0, passage_counts)
    starts = offsets[rows] // _WORD_BYTES + search.slack + passage_offsets
    similarity = _jaccard_similarities(words, source_words, search)[starts]
    has_source = pairs["source_doc_id"].is_valid().to_numpy(zero_copy_only=False)
    is_match = has_source[rows] & (similarity >= search.min_similarity)

    run_starts, sizes = runs(rows, is_match, is_match * similarity)
    rows = rows[run_starts]
    is_match = is_match[run_starts]
    similarity = similarity[run_starts]
    is_verbatim = is_match & (similarity == 1)
    return {
        "doc_id": ids[rows],
        "first": firsts[rows] + passage_offsets[run_starts],
        "passages": sizes,
        "source_doc_id": pairs["source_doc_id"].take(rows),
        "shift": shifts[rows],
        "similarity": pa.array(similarity, mask=~is_match),
        "is_likely": pairs["is_likely"].take(rows),
        "words": _extract_excerpts(
            words, starts[run_starts], np.where(is_verbatim, 1, sizes), search
        ),
    }


def _extract_excerpts(
    words: np.ndarray,
    starts: np.ndarray,
    passage_counts: np.ndarray,
    search: SearchConfig,
) -> pa.Array:
    """Extract the words of each run of passages, including its margins."""
    sizes = passage_counts + search.overhang
    return to_binary_array(
        words[concat_ranges(starts - search.slack, sizes)], sizes_to_offsets(sizes)
    )


def _flatten_excerpts(
    excerpts: pa.Array, search: SearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated words and the start index of each excerpt's first passage."""
    content, offsets = flatten_bytes(excerpts)
    return content.view("<u4"), offsets[:-1] // _WORD_BYTES + search.slack


def _jaccard_similarities(
    words: np.ndarray, source_words: np.ndarray, search: SearchConfig
) -> np.ndarray:
    """Compute the Jaccard similarity of the two passages at each start position.

    Equal shingles are matched one to one, nearest first. A match counts toward the passages that
    contain both its shingles. The similarity is 0 if the first or last shingle is unmatched.
    """
    shingles, source_shingles = (
        window_hashes(arr, search.shingle_words) for arr in (words, source_words)
    )
    span, size = search.span, len(shingles)
    unmatched, source_unmatched = np.ones((2, size), bool)
    deltas = np.zeros(size + span + 1, np.int64)
    for shift in sorted(range(-search.slack, search.slack + 1), key=abs):
        indices = np.flatnonzero(unmatched)
        indices = indices[(indices + shift >= 0) & (indices + shift < size)]
        indices = indices[
            (shingles[indices] == source_shingles[indices + shift])
            & source_unmatched[indices + shift]
        ]
        unmatched[indices] = source_unmatched[indices + shift] = False
        deltas[indices + max(shift, 0) + 1] += 1
        deltas[indices + min(shift, 0) + 1 + span] -= 1
    intersection = np.cumsum(deltas)[span : size + 1]
    has_matching_ends = ~unmatched[: size - span + 1] & ~unmatched[span - 1 :]
    return has_matching_ends * intersection / (2 * span - intersection)


class _WordBlock(NamedTuple):
    """The words of a batch of runs in one flat array, with overlapping words stored only once."""

    runs: pa.RecordBatch
    words: np.ndarray
    ids: np.ndarray  # document id of each word
    at: np.ndarray  # position of each word in its document
    rows: np.ndarray  # run index of each passage
    starts: np.ndarray  # index of each passage's first word

    @classmethod
    def of(cls, batch: pa.RecordBatch, search: SearchConfig) -> _WordBlock:
        batch = batch.sort_by([("doc_id", "ascending"), ("first", "ascending")])
        ids, firsts, passage_counts = columns_to_numpy(
            batch, "doc_id", "first", "passages"
        )
        # Disjoint runs get an extra zero-filled margin so that no excerpt reads into the next run.
        sizes = passage_counts + search.overhang
        strides = sizes + 2 * search.slack
        np.minimum(
            strides[:-1], np.diff(firsts), out=strides[:-1], where=ids[:-1] == ids[1:]
        )
        offsets = sizes_to_offsets(strides)[:-1] + search.slack
        words = np.zeros(strides.sum(), "<u4")
        words[concat_ranges(offsets, sizes)] = _flatten_excerpts(
            batch["words"], search
        )[0]
        positions = concat_ranges(firsts - 2 * search.slack, strides)
        rows = np.arange(len(ids)).repeat(passage_counts)
        starts = concat_ranges(offsets + search.slack, passage_counts)
        return cls(batch, words, ids.repeat(strides), positions, rows, starts)

    def per_passage(self, values: pa.Array) -> np.ndarray:
        """Expand per-run values to one value per passage."""
        return values.to_numpy(zero_copy_only=False)[self.rows]

    def covered(self, starts: np.ndarray, span: int, margin: int = 0) -> np.ndarray:
        """Return a mask of words whose shingle is in, or within ``margin`` of, a given passage."""
        deltas = np.zeros(len(self.words) + 1, np.int64)
        deltas[starts - margin] += 1
        deltas[starts + span + margin] -= 1
        return np.cumsum(deltas[:-1]) > 0


def _word_count(passages: DataFrame, search: SearchConfig) -> int:
    return passages.agg(F.sum(col("passages") + search.overhang)).first()[0] or 0


def _with_verbatim_repeats(passages: DataFrame, search: SearchConfig) -> DataFrame:
    """Re-split runs, assigning a source to likely passages found verbatim in an earlier document."""

    def build_postings(batch: pa.RecordBatch) -> Postings:
        block = _WordBlock.of(batch, search)
        starts = block.starts[block.per_passage(block.runs["is_likely"])]
        hashes = window_hashes(block.words, search.min_words)[starts]
        return Postings.of(
            hashes, block.ids[starts], block.at[starts], np.ones(len(starts), bool)
        )

    def assign_sources(batch: pa.RecordBatch, holders: Postings) -> list[Columns]:
        block = _WordBlock.of(batch, search)
        ids = block.ids[block.starts]
        positions = block.at[block.starts]
        hits, entries = holders.find(
            window_hashes(block.words, search.min_words)[block.starts]
        )
        sources = ids.copy()
        shifts = np.zeros_like(positions)
        sources[hits] = holders.earliest[entries]
        shifts[hits] = holders.at[entries] - positions[hits]
        is_duplicate = (sources < ids) & block.per_passage(block.runs["is_likely"])
        run_starts, sizes = runs(
            block.rows, is_duplicate, sources * is_duplicate, shifts * is_duplicate
        )
        rows = block.rows[run_starts]
        is_duplicate = is_duplicate[run_starts]
        words = _extract_excerpts(
            block.words,
            block.starts[run_starts],
            np.where(is_duplicate, 1, sizes),
            search,
        )
        split_runs = {
            "doc_id": ids[run_starts],
            "first": positions[run_starts],
            "passages": sizes,
            "source_doc_id": pa.array(sources[run_starts], mask=~is_duplicate),
            "shift": shifts[run_starts],
            "similarity": pc.if_else(
                is_duplicate, 1.0, block.runs["similarity"].take(rows)
            ),
            "is_likely": block.runs["is_likely"].take(rows),
            "words": words,
        }
        return [split_runs]

    return map_with_postings(
        passages,
        _word_count(passages, search),
        build_postings,
        assign_sources,
        _RUN_SCHEMA,
    )


def _run_boundaries(verbatim_runs: DataFrame) -> DataFrame:
    """Return the passages where one verbatim run follows another, as their margins may be new."""
    run_ends = verbatim_runs.selectExpr("doc_id", "first + passages AS first")
    return (
        verbatim_runs.join(run_ends, ["doc_id", "first"], "semi")
        .groupBy("words")
        .agg(F.min(struct("doc_id", "first", "similarity")).alias("earliest"))
        .select("earliest.*", lit(1).alias("passages"), "words")
    )


def _find_fuzzy_repeats(
    passages: DataFrame, search: SearchConfig, persist: Materializer
) -> Iterator[DataFrame]:
    """Yield near-duplicate matches among the distinct ``passages`` for those still unmatched.

    Only the first of several identical passages is a source. A passage is no longer probed once it
    has a match, which avoids an all-pairs comparison within a cluster of near duplicates.
    """
    prefix_index = persist(_build_prefix_index(passages, search))
    probes = prefix_index.filter("is_probe").withColumn(
        "section", expr(f"first DIV {_SECTION_SIZE}")
    )
    sources = prefix_index.filter("NOT is_probe")
    prev_limit = 0
    while not probes.isEmpty():
        limit = max(prev_limit, 1) * _SOURCE_LIMIT_GROWTH
        ranked_sources = persist(_rank_sources(sources, probes, prev_limit, limit + 1))
        pairs = fan_out_join(
            ranked_sources.filter(col("rank") <= limit),
            probes,
            ["shingle"],
            split_rows=True,
        )
        matches = persist(
            _keep_earliest_source(
                _match_probes(pairs.filter("source_doc_id < doc_id"), search)
            )
        )
        yield matches
        next_sources = ranked_sources.filter(col("rank") > limit).select(
            "shingle", "source_doc_id"
        )
        if next_sources.isEmpty():
            return
        pending_probes = join_lookup(probes, next_sources, ["shingle"]).filter(
            "source_doc_id < doc_id"
        )
        probes = persist(
            _drop_matched_starts(pending_probes.drop("source_doc_id"), matches)
        )
        prev_limit = limit


def _build_prefix_index(passages: DataFrame, search: SearchConfig) -> DataFrame:
    """Index runs of passages by each of their rarest shingles, as both probes and sources.

    This is prefix filtering: two matching passages have at most ``slack`` unmatched shingles each,
    so their rarest matched shingle is among the ``slack + 1`` rarest of both.
    """

    def build_postings(batch: pa.RecordBatch) -> Postings:
        block = _WordBlock.of(batch, search)
        indices = np.flatnonzero(block.covered(block.starts, search.span, search.slack))
        hashes = window_hashes(block.words, search.shingle_words)[indices]
        is_boundary = block.per_passage(block.runs["similarity"]) == 1
        in_non_boundary_passage = block.covered(
            block.starts[~is_boundary], search.span
        )[indices]
        return Postings.of(
            hashes, block.ids[indices], np.zeros_like(indices), in_non_boundary_passage
        )

    schema = (
        "is_probe boolean, shingle long, doc_id long, first int, passages int, words binary, "
        "starts array<int>, anchors binary"
    )
    select_rarest = partial(_rarest_shingles, search=search)
    return map_with_postings(
        passages, _word_count(passages, search), build_postings, select_rarest, schema
    )


def _rarest_shingles(
    batch: pa.RecordBatch, holders: Postings, search: SearchConfig
) -> list[Columns]:
    """Build a block's probe and source rows. Shingles with no possible match rank first, as -1."""
    block, holders = _WordBlock.of(batch, search), holders.take(np.lexsort(holders[:2]))
    hits, ranks = holders.find(window_hashes(block.words, search.shingle_words))
    is_covered = block.covered(block.starts, search.span, search.slack)
    probe_ranks, source_ranks = np.full((2, len(block.words)), -1)
    probe_ranks[hits] = np.where(holders.earliest[ranks] < block.ids[hits], ranks, -1)
    source_ranks[hits] = np.where(holders.last[ranks] > block.ids[hits], ranks, -1)
    source_ranks[~is_covered] = -1

    def keys_to_runs(keys: np.ndarray, anchors: np.ndarray | None = None) -> Columns:
        ranks, starts = keys >> 32, keys & 2**32 - 1
        run_starts, sizes = runs(
            ranks, starts - np.arange(len(starts)), block.at[starts] // _SECTION_SIZE
        )
        # Neighbouring runs share most of their words, so sorting by position improves compression.
        order = np.argsort(starts[run_starts])
        ranks = ranks[run_starts[order]]
        starts = starts[run_starts[order]]
        sizes = sizes[order]
        columns = {
            "is_probe": np.full(len(starts), anchors is not None),
            "shingle": holders.hashes[ranks],
            "doc_id": block.ids[starts],
            "first": block.at[starts],
            "passages": sizes,
            "words": _extract_excerpts(block.words, starts, sizes, search),
            **dict.fromkeys(["starts", "anchors"], pa.nulls(len(starts))),
        }
        if anchors is not None:
            passage_starts = concat_ranges(starts, sizes)
            offsets = sizes_to_offsets(sizes)
            columns["starts"] = pa.ListArray.from_arrays(
                offsets, block.at[passage_starts]
            )
            columns["anchors"] = to_binary_array(
                anchors[passage_starts].ravel(), offsets * anchors.shape[1]
            )
        return columns

    return [
        keys_to_runs(*_probe_keys(block, probe_ranks, search)),
        keys_to_runs(_source_keys(block, source_ranks, is_covered, search)),
    ]


def _probe_keys(
    block: _WordBlock, ranks: np.ndarray, search: SearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``rank << 32 | start`` keys and rarest-shingle offsets for the unmatched passages.

    A passage cannot have a source if its first or last shingle, or more than ``slack`` shingles,
    appear in no earlier document. A source must contain both end shingles, so shingles more
    frequent than either of them are skipped.
    """
    span, slack = search.span, search.slack
    starts = block.starts[block.per_passage(block.runs["similarity"].is_null())]
    starts = starts[_rolling_counts(ranks < 0, span)[starts] <= slack]
    keys = []
    anchors = np.zeros((len(ranks), slack + 1), np.int32)
    for batch_starts in np.array_split(
        starts[:, None], len(starts) // _RANK_BATCH_SIZE + 1
    ):
        passage_ranks = ranks[batch_starts + np.arange(span)]
        rarest, offsets = np.divmod(
            np.sort(passage_ranks * span + np.arange(span))[:, : slack + 1], span
        )
        anchors[batch_starts[:, 0], : offsets.shape[1]] = np.where(
            rarest < 0, offsets[:, -1:], offsets
        )
        in_prefix = (rarest >= 0) & (
            rarest <= np.minimum(passage_ranks[:, :1], passage_ranks[:, -1:])
        )
        keys.append(_sorted_unique((rarest << 32 | batch_starts)[in_prefix]))
    return np.sort(np.concatenate(keys)), anchors


def _source_keys(
    block: _WordBlock, ranks: np.ndarray, is_covered: np.ndarray, search: SearchConfig
) -> np.ndarray:
    """Return ``rank << 32 | start`` keys for the passages that a later document could match.

    Passages are deduplicated within each document. The match for a first or last shingle can fall
    in a margin, so rare shingles in the margins are indexed too.
    """
    span, slack = search.span, search.slack
    is_complete = _rolling_counts(is_covered, span) == span
    starts = np.flatnonzero(is_complete & (_rolling_counts(ranks < 0, span) <= slack))
    content_hashes = window_hashes(block.words, search.overhang + 1)[starts - slack]
    starts = starts[
        np.unique(content_hashes + mix64(block.ids[starts]), return_index=True)[1]
    ]
    keys = []
    for batch_starts in np.array_split(
        starts[:, None], len(starts) // _RANK_BATCH_SIZE + 1
    ):
        excerpt_ranks = ranks[batch_starts + np.arange(-slack, span + slack)]
        rarest = np.sort(excerpt_ranks[:, slack : slack + span])[:, : slack + 1]
        in_prefix = (excerpt_ranks >= 0) & (excerpt_ranks <= rarest[:, -1:])
        keys.append(_sorted_unique((excerpt_ranks << 32 | batch_starts)[in_prefix]))
    return np.sort(np.concatenate(keys))


def _rolling_counts(flags: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = sizes_to_offsets(flags)
    return prefix_sums[width:] - prefix_sums[:-width]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[runs(values)[0]]


def _rank_sources(
    sources: DataFrame, probes: DataFrame, prev_limit: int, limit: int
) -> DataFrame:
    """Rank each probed shingle's sources, earliest first, keeping ``prev_limit < rank <= limit``."""
    latest_probes = probes.groupBy("shingle").agg(F.max("doc_id").alias("latest"))
    source_cols = ["doc_id", "first", "passages", "words"]
    rank = row_number().over(Window.partitionBy("shingle").orderBy("doc_id", "first"))
    return (
        join_lookup(sources.select("shingle", *source_cols), latest_probes, ["shingle"])
        .filter("doc_id < latest")
        .withColumn("rank", rank)
        .filter((col("rank") > prev_limit) & (col("rank") <= limit))
        .select(
            "shingle",
            "rank",
            *(col(name).alias(f"source_{name}") for name in source_cols),
        )
    )


def _match_probes(pairs: DataFrame, search: SearchConfig) -> DataFrame:
    """Return the passages of each probe that match a passage of its paired source."""
    find_best_matches = partial(_best_matches, search=search)
    return map_chunks(
        pairs, find_best_matches, _MATCH_SCHEMA, "words", _PAIR_CHUNK_BYTES
    )


def _find_alignments(pairs: pa.RecordBatch, search: SearchConfig) -> np.ndarray:
    """Find passage pairs that have one of the probe's rarest shingles at the same offset.

    Returns each alignment's row and its offsets into the probe and source runs, sorted by row,
    shift and probe offset.
    """
    (probe, probe_bases), (source, source_bases) = (
        _flatten_excerpts(pairs[name], search) for name in ("words", "source_words")
    )
    probe, source = (
        window_hashes(arr, search.shingle_words) for arr in (probe, source)
    )
    firsts, passage_counts, sizes = columns_to_numpy(
        pairs, "first", "passages", "source_passages"
    )
    rows = pc.list_parent_indices(pairs["starts"]).to_numpy()
    probe_offsets, sizes = (
        pairs["starts"].flatten().to_numpy() - firsts[rows],
        sizes[rows],
    )
    anchors = (
        flatten_bytes(pairs["anchors"])[0]
        .view(np.int32)
        .reshape(passage_counts.sum(), -1)
    )
    source_starts = concat_ranges(source_bases[rows], sizes)
    is_aligned = np.zeros(len(source_starts), bool)
    for anchor in anchors[sizes_to_offsets(passage_counts)[rows] + probe_offsets].T:
        anchor_hashes = probe[probe_bases[rows] + probe_offsets + anchor]
        is_aligned |= source[
            source_starts + anchor.repeat(sizes)
        ] == anchor_hashes.repeat(sizes)
    rows, probe_offsets = (
        arr.repeat(sizes)[is_aligned] for arr in (rows, probe_offsets)
    )
    source_offsets = source_starts[is_aligned] - source_bases[rows]
    return np.array([rows, probe_offsets, source_offsets])[
        :, np.lexsort((probe_offsets, source_offsets - probe_offsets, rows))
    ]


def _best_matches(pairs: pa.RecordBatch, search: SearchConfig) -> Columns:
    rows, probe_offsets, source_offsets = _find_alignments(pairs, search)
    run_starts, counts = runs(rows, source_offsets - probe_offsets)
    sizes = (
        probe_offsets[run_starts + counts - 1]
        - probe_offsets[run_starts]
        + 1
        + search.overhang
    )

    def gather_words(column: str, start_offsets: np.ndarray) -> np.ndarray:
        words, bases = _flatten_excerpts(pairs[column], search)
        excerpts = words[
            concat_ranges(bases[rows[run_starts]] + start_offsets - search.slack, sizes)
        ]
        # A zero separator after each excerpt stops its shingles from matching those of the next.
        return np.insert(excerpts, np.cumsum(sizes), 0)

    probe = gather_words("words", probe_offsets[run_starts])
    source = gather_words("source_words", source_offsets[run_starts])
    starts = (
        np.repeat(sizes_to_offsets(sizes + 1)[:-1] - probe_offsets[run_starts], counts)
        + probe_offsets
    )
    similarity = _jaccard_similarities(probe, source, search)[starts + search.slack]
    ids, firsts, source_ids, source_firsts = (
        arr[rows]
        for arr in columns_to_numpy(
            pairs, "doc_id", "first", "source_doc_id", "source_first"
        )
    )
    firsts, shifts = (
        firsts + probe_offsets,
        source_firsts + source_offsets - firsts - probe_offsets,
    )
    best = np.flatnonzero(similarity >= search.min_similarity)
    best = best[
        np.lexsort(
            [key[best] for key in (shifts, -similarity, source_ids, firsts, ids)]
        )
    ]
    best = best[runs(ids[best], firsts[best])[0]]
    return {
        "doc_id": ids[best],
        "first": firsts[best],
        "passages": np.ones(len(best), np.int32),
        "source_doc_id": source_ids[best],
        "shift": shifts[best],
        "similarity": similarity[best],
    }


def _keep_earliest_source(matches: DataFrame) -> DataFrame:
    """Keep each matched passage's earliest source, at the position with the highest similarity."""
    source = struct("source_doc_id", -col("similarity"), "shift", "similarity")
    return (
        matches.groupBy("doc_id", "first")
        .agg(F.min(source).alias("source"))
        .select(
            "doc_id",
            "first",
            "source.source_doc_id",
            "source.shift",
            "source.similarity",
        )
        .withColumn("passages", lit(1))
    )


def _drop_matched_starts(probes: DataFrame, matches: DataFrame) -> DataFrame:
    """Remove matched positions from each probe's ``starts`` and drop probes with none left."""
    section = expr(f"first DIV {_SECTION_SIZE}").alias("section")
    matched_starts = matches.groupBy("doc_id", section).agg(
        collect_list("first").alias("taken")
    )
    return (
        probes.join(matched_starts, ["doc_id", "section"], "left")
        .withColumn("starts", coalesce(array_except("starts", "taken"), "starts"))
        .filter(F.size("starts") > 0)
        .drop("taken")
    )


def _merge_runs(matches: DataFrame, search: SearchConfig) -> DataFrame:
    pair_window = Window.partitionBy("doc_id", "source_doc_id").orderBy("first", "end")
    prev_max_end = F.max("end").over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("end", col("first") + col("passages") + search.min_words - 1)
        .withColumn("leaves_gap", col("first") > prev_max_end)
        .withColumn("run", count_if("leaves_gap").over(pair_window))
        .groupBy("doc_id", "source_doc_id", "run")
        .agg(
            F.min("first").alias("start_word"),
            F.max("end").alias("end_word"),
            F.min(struct("first", "shift"))["shift"].alias("shift"),
            F.min("similarity").alias("similarity"),
        )
        .select(
            "doc_id",
            "source_doc_id",
            "start_word",
            "end_word",
            greatest(col("start_word") + col("shift"), lit(0)).alias(
                "source_start_word"
            ),
            "similarity",
        )
    )
