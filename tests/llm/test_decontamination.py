"""Test the q-gram filter and banded alignment against brute-force edit distances."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from moodtape.llm import decontamination, queries
from moodtape.llm.decontamination import MatchConfig, QgramIndex
from moodtape.llm.documents import read_corpus_table
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ids_and_texts,
    generate_text,
)


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the pattern's minimum edit distance to any substring of the text, using unbanded DP."""
    code_points = np.array([*map(ord, text)])
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for character in pattern:
        row = np.append(
            row[0] + 1,
            np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(character))),
        )
        row = np.minimum.accumulate(row - positions) + positions
    return row.min()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    edit_types = rng.choice([["", "c", "cc"], [""], ["cc"], ["c"]])
    characters = list(text)
    for pos in rng.sample(range(len(text)), n_edits):
        edit_type = rng.choice(edit_types)
        characters[pos] = characters[pos] + "c" if edit_type == "cc" else edit_type
    return "".join(characters)


@pytest.mark.parametrize(
    ("alphabet", "hits_in_memory"), [("ab", 500), ("abdefghi", 10**6)]
)
def test_finds_exactly_the_items_within_edit_budget(
    monkeypatch, alphabet, hits_in_memory
):
    monkeypatch.setattr(decontamination, "_HITS_IN_MEMORY", hits_in_memory)
    rng = random.Random(1)

    def generate_string(min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    items = [generate_string(24, 60) for _ in range(8)]
    copies = (apply_random_edits(rng, item, rng.randint(0, 8)) for item in items * 20)
    texts = [generate_string(0, 30) + copy + generate_string(0, 9) for copy in copies]
    index = QgramIndex(
        pa.table({"item_id": range(8), "text": items}), MatchConfig(60, 0.1, q=6)
    )
    ids = pa.array(range(len(texts)))
    leaks = index.leaks(pa.record_batch({"doc_id": ids, "row_key": ids, "text": texts}))
    assert rows(pa.table(leaks).select(["doc_id", "item_id", "edits"])) == [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := substring_edit_distance(item, text)) <= len(item) // 10
    ]


@pytest.mark.parametrize(
    ("alphabet", "hits_in_memory"), [("ab", 500), ("abdefghi", 10**6)]
)
def test_finds_exactly_the_windows_within_edit_budget(
    monkeypatch, alphabet, hits_in_memory
):
    monkeypatch.setattr(decontamination, "_HITS_IN_MEMORY", hits_in_memory)
    rng = random.Random(3)
    items = ["".join(rng.choices(alphabet, k=size)) for size in (41, 10, 97, 160)]
    excerpts = (item[rng.randrange(len(item) // 2) :][:70] for item in items * 15)
    texts = [
        apply_random_edits(rng, excerpt, rng.randint(0, 5)) for excerpt in excerpts
    ]
    expected = []
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        starts = range(len(item) - 39)
        distances = [
            substring_edit_distance(item[start : start + 40], text) for start in starts
        ]
        if matches := [distance for distance in distances if distance <= 4]:
            expected.append(
                (doc_id, item_id, min(matches), len(matches) / len(distances))
            )

    index = QgramIndex(
        pa.table({"item_id": range(4), "text": items}), MatchConfig(40, 0.1, q=6)
    )
    ids = pa.array(range(len(texts)))
    leaks = pa.table(
        index.leaks(pa.record_batch({"doc_id": ids, "row_key": ids, "text": texts}))
    )
    assert (
        expected
        and rows(leaks.select(["doc_id", "item_id", "edits", "share"])) == expected
    )


def find_item_matches(item: str, texts: list[str]) -> list[tuple]:
    index = QgramIndex(pa.table({"item_id": [0], "text": [item]}), MatchConfig())
    ids = pa.array(range(len(texts)))
    leaks = pa.table(
        index.leaks(pa.record_batch({"doc_id": ids, "row_key": ids, "text": texts}))
    )
    return rows(leaks.select(["doc_id", "start", "end", "edits"]))


def test_finds_single_window_excerpt_at_every_offset():
    item = "".join(random.Random(4).choices("abdefghi", k=200))
    matches = find_item_matches(
        item, [item[start : start + 64] for start in range(137)]
    )
    assert len(matches) == 137
    assert matches == [(doc_id, 0, 64, 0) for doc_id in range(137)]


@pytest.mark.parametrize(("size", "places"), [(100, [47]), (160, [50, 105])])
def test_finds_whole_item_within_edit_budget_when_no_window_matches(size, places):
    # The item and its edits are synthetic.
    text = item = "".join(random.Random(5).choices("abdefghi", k=size))
    for pos in places:
        text = f"{text[:pos]}cccccc{text[pos + 6 :]}"
    assert (
        min(
            substring_edit_distance(item[start : start + 64], text)
            for start in range(size - 63)
        )
        > 5
    )
    over_budget_text = f"{text[:20]}ccc{text[23:]}"
    assert find_item_matches(item, [text, over_budget_text]) == [
        (0, 0, size, 6 * len(places))
    ]


def test_locates_items_regardless_of_case_whitespace_and_block(spark):
    rng = random.Random(2)
    short_item = generate_text(rng, 12, "fr")
    long_item = generate_text(rng, 200)
    items = [
        (1, short_item),
        (1, short_item),
        (2, long_item),
        (3, "th"),
        (4, None),
        (None, ""),
    ]
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    reformatted = short_item.upper().replace(" ", " ,\n")
    prefix = "😀" + generate_text(rng, 40_000) + "\t"
    # A span covers only the matching windows, so align the excerpt with window boundaries.
    excerpt = long_item[320:480].strip()
    contaminated = [
        (1, f"{prefix}{reformatted}!"),
        (2, excerpt),
        (None, short_item),
        (3, short_item),
        (3, short_item),
    ]
    clean = [
        (3, "clean"),
        (4, short_item[:30]),
        (5, short_item[30:]),
        (6, long_item[:50]),
    ]
    clean += enumerate(EDGE_CASE_TEXTS, start=10)
    docs_df = documents(spark, contaminated + clean, partitions=1)

    leaks = rows(
        decontamination.find_leaks(docs_df, benchmark_df, block_chars=500).drop(
            "row_key"
        )
    )
    assert [leak[:5] for leak in leaks] == [
        (1, 1, len(prefix), len(prefix + reformatted), 0),
        (2, 2, 0, len(excerpt), 0),
        (3, 1, 0, len(short_item), 0),
        (None, 1, 0, len(short_item), 0),
    ]
    assert [leak[5] == 1 for leak in leaks] == [True, False, True, True]
    assert (
        collect_ids_and_texts(decontamination.drop_contaminated(docs_df, benchmark_df))
        == clean
    )
    assert decontamination.find_leaks(docs_df, benchmark_df.limit(0)).isEmpty()


def test_sample_leaks_match_substring_search(spark, sample_dir):
    docs, items = (
        [
            (row[0], row[1].upper())
            for row in rows(read_corpus_table(spark, sample_dir, name))
        ]
        for name in ("documents", "benchmark")
    )
    expected = [
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    ]
    actual = rows(
        queries.benchmark_leaks(spark, sample_dir).select("doc_id", "item_id")
    )
    assert expected and actual == expected
