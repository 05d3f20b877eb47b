"""Test token chunks against the reference tokenizer, and sequence packing against its bounds."""

from __future__ import annotations

import math
import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moodtape.llm import packing, queries
from moodtape.llm.tokens import CachingEncoder
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def expected_chunks(ids: list[int], capacity: int) -> list[tuple]:
    boundaries = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
    return [
        (
            chunk_index,
            start,
            end - start,
            struct.pack(f"<{end - start}I", *ids[start:end]),
        )
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
    ]


def validate_and_count_sequences(
    placements: list[tuple[int, int, int]], capacity: int
) -> int:
    """Validate sequence IDs, offsets and lengths, and return the number of sequences."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for chunks in sequences.values():
        *offsets, total = accumulate((length for _, length in chunks), initial=0)
        assert [offset for offset, _ in chunks] == offsets and total <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def count_planned_sequences(counts: dict[int, int], capacity: int) -> int:
    placements = [
        (first_id + sequence_index, offset + slot * length, length)
        for length, first_id, n_sequences, offset, chunks_per_sequence in packing.plan_packing(
            counts, capacity
        )
        for sequence_index in range(n_sequences)
        for slot in range(chunks_per_sequence)
    ]
    assert Counter(length for *_, length in placements) == counts
    return validate_and_count_sequences(placements, capacity)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    fragments = [
        *" \n\t\r.,!'\"|#1sé",
        "  ",
        "word",
        "'ll",
        " ",
        " ",
        "\x85",
        "中",
        "😀",
    ]
    fragments += ["<|endoftext|>", "\x1c", "　", " "]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(20_000)
    ]
    encoder = CachingEncoder(path.read_text())
    tokenizer = Tokenizer.from_file(str(path))
    for batch in (texts, texts[:50], [""]):
        ids, offsets = encoder.encode(pa.array(batch))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30)))
def test_plan_assigns_each_chunk_exactly_once(counts):
    total = sum(length * count for length, count in counts.items())
    assert total / 40 <= count_planned_sequences(counts, 40) <= total / 20 + 1


def test_exact_fit_pairs_and_triples_outperform_best_fit():
    assert count_planned_sequences({51: 6, 27: 6, 26: 6, 23: 12}, 100) == 9
    assert count_planned_sequences({40: 10, 30: 20}, 100) == 10


def test_plan_size_does_not_grow_with_chunk_counts():
    plan = packing.plan_packing(
        {length: 10**12 // length for length in range(1, 1025)}, 1024
    )
    assert len(plan) < 5000


def test_packed_sequences_preserve_token_ids_of_every_row(spark, scattered, ids_of):
    rng = random.Random(2)
    texts = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(rng, rng.randint(1, 90)) for _ in range(150)),
            ]
        )
    ]
    texts += [(None, "no id"), texts[-1], (8, "another text")]
    packed_df = packing.pack_documents(
        documents(spark, texts), queries.default_tokenizer(), 64
    )

    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "sequence_id",
        "offset",
    ]
    actual = rows(packed_df)
    expected = [
        (doc_id, *chunk)
        for doc_id, text in texts
        for chunk in expected_chunks(ids_of(text), 64)
    ]
    assert Counter(row[:5] for row in actual) == Counter(expected)
    validate_and_count_sequences([(*row[5:], row[3]) for row in actual], 64)
    sequences = dict(
        rows(packing.assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    assert all(
        sequences[sequence_id][4 * offset :].startswith(ids)
        for *_, ids, sequence_id, offset in actual
    )


def test_pack_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    schema = "doc_id long, piece int, length long, lane int, rank int, row int, offset string"
    chunks_df = spark.createDataFrame([(1, 0, 3, 7, 8, 9, "old")], schema)
    assert rows(packing.pack(chunks_df, 4)) == [(1, 0, 3, 7, 8, 9, 0, 0)]
    with pytest.raises(ValueError, match="from 1 to 2"):
        packing.pack(chunks_df, 2)


def test_sample_sequence_count_is_near_lower_bound(spark, sample_dir, ids_of):
    actual = rows(queries.packed_pieces(spark, sample_dir))
    assert [row[:5] for row in actual] == [
        (doc["doc_id"], *chunk[:3], zlib.crc32(chunk[3]))
        for doc in pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
        for chunk in expected_chunks(ids_of(doc["text"]), 1024)
    ]
    n_sequences = validate_and_count_sequences(
        [(*row[5:], row[3]) for row in actual], 1024
    )
    assert n_sequences <= math.ceil(
        1.001 * math.ceil(sum(row[3] for row in actual) / 1024)
    )
