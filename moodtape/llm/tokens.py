"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from moodtape.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
)
from moodtape.llm.batches import Columns, map_chunks
from moodtape.llm.documents import select_id_and_text

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 48


def _byte_class(byte_values: bytes | set[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


# In UTF-8, all non-ASCII whitespace starts with byte C2, E1, E2 or E3.
_STARTS_VISIBLE = _byte_class(
    {*range(0x21, 0x7F), *range(0xC3, 0xF5)} - {0xE1, 0xE2, 0xE3}
)
_IS_LETTER = _byte_class(
    {*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)}
)
_IS_CLOSING_PUNCTUATION = _byte_class(b'!"#$%&)*,.:;?')


def token_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each row into pieces with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded with the given ``tokenizers`` file and ``eos_id`` is appended, so null
    or empty text yields one token. Only documents longer than ``max_tokens`` are split, and only
    their first piece can be partial. ``start`` is the piece's token offset in the document, and
    ``ids`` holds its token ids as unsigned little-endian 32-bit integers. Rows with a null or
    duplicate id are treated like any others.

    The tokenizer file is read on the driver and broadcast to the executors.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    def tokenize_chunk(chunk: pa.RecordBatch) -> Columns:
        ids, offsets = _get_encoder(broadcast_definition.value).encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        sizes = np.diff(offsets) + 1
        n_pieces = -(-sizes // max_tokens)
        rows = np.repeat(np.arange(len(sizes)), n_pieces)
        pieces = concat_ranges(0, n_pieces)
        ends = sizes[rows] - (n_pieces[rows] - 1 - pieces) * max_tokens
        lengths = np.minimum(ends, max_tokens)
        return {
            "doc_id": chunk["doc_id"].take(rows),
            "piece": pieces,
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary_array(ids, sizes_to_offsets(lengths)),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_chunks(select_id_and_text(docs), tokenize_chunk, schema)


class CachingEncoder:
    """A tokenizer wrapper that caches the ids of repeated words without changing the output.

    Byte-level BPE never merges across pre-tokenizer boundaries, so texts are split wherever such a
    boundary is guaranteed and each distinct part is encoded once. Other tokenizers get whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._may_cut = _splits_at_words(config)
        # Added tokens are extracted first, so whitespace before one is not a word prefix.
        added_first_bytes = {
            token["content"].encode()[0] for token in config["added_tokens"]
        }
        self._starts_word = _STARTS_VISIBLE & ~_byte_class(added_first_bytes)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        content, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[offsets] = True
        if self._may_cut:
            is_boundary |= _word_boundaries(
                content, self._starts_word.take(content) & ~is_boundary[:-1]
            )
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(content, boundaries).dictionary_encode()
        encoded = self._encoded(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return ids.view("<u4"), id_offsets[np.searchsorted(boundaries, offsets)] // 4

    def _encoded(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        texts = [words[index].decode() for index in cache_misses]
        new_ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(texts, False, False)
        ]
        packed = to_binary_array(
            np.fromiter(chain.from_iterable(new_ids), "<u4"),
            sizes_to_offsets(list(map(len, new_ids))),
        )
        if len(self._known) > _MAX_CACHED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._known = dict(islice(self._known.items(), _MAX_CACHED_WORDS * 2 // 3))
        for index, ids in zip(cache_misses, packed.to_numpy(zero_copy_only=False)):
            encoded[index] = ids
            if len(words[index]) <= _MAX_CACHED_WORD_BYTES:
                self._known[words[index]] = ids
        return encoded


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    """Return one encoder per worker process, so its word cache is reused across tasks.

    Tokenizer parallelism is disabled by default because each task has a single core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)


def _word_boundaries(content: np.ndarray, starts_word: np.ndarray) -> np.ndarray:
    """Return a mask of safe split positions.

    Boundaries fall before a space that precedes a word, on both sides of an LF that precedes a
    word, and between a letter and closing punctuation.
    """
    before = content[:-1]
    after = content[1:]
    precedes_word = starts_word[1:]
    is_line_break = precedes_word & (before == ord("\n"))
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_line_break | _IS_LETTER.take(
        before
    ) & _IS_CLOSING_PUNCTUATION.take(after)
    is_boundary[:-2] |= is_line_break | precedes_word & (before == ord(" "))
    return is_boundary


def _splits_at_words(definition: dict) -> bool:
    def is_split_safe(token: dict) -> bool:
        content = np.frombuffer(token["content"].encode(), np.uint8)
        is_plain = not (token["lstrip"] or token["rstrip"] or token["single_word"])
        is_visible = content > ord(" ")
        return (
            is_plain
            and is_visible.all()
            and not _word_boundaries(content, is_visible).any()
        )

    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(map(is_split_safe, definition["added_tokens"]))
    )
