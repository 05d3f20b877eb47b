"""Test compact windows and duplicate passage detection against brute-force references."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from moodtape.llm import passages, queries
from moodtape.llm.arrays import mix64, sizes_to_offsets, window_hashes
from moodtape.llm.compact_windows import Forest
from moodtape.llm.documents import read_corpus_table
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    collect_ids_and_texts,
    generate_text,
    split_words,
)
from tests.scale import as_if_large, rows_moved


def count_shingles(words: list[str]) -> Counter:
    return Counter(zip(*(words[offset:] for offset in range(5))))


def assert_sound_and_complete(
    texts: dict[int, str | None], matches: list[tuple]
) -> None:
    """Assert that each match is similar to its source and all exact 50-word duplicates are covered."""
    words = {
        doc_id: split_words(ascii_lower(text or ""))
        for doc_id, text in sorted(texts.items())
    }
    covered, first_doc_by_hash = defaultdict(set), {}
    for doc_id, source_id, start, end, source_start, similarity in matches:
        assert (
            source_id < doc_id
            and start + 50 <= end <= len(words[doc_id])
            and similarity >= 0.8
        )
        shingles = count_shingles(words[doc_id][start : start + 50])
        source_shingles = count_shingles(
            words[source_id][source_start : source_start + 50]
        )
        assert (shingles & source_shingles).total() >= 0.8 * (
            shingles | source_shingles
        ).total()
        covered[doc_id].update(range(start, end))
    for doc_id, doc_words in words.items():
        for start in range(len(doc_words) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(doc_words[start : start + 50])), doc_id
                )
                != doc_id
            ):
                assert covered[doc_id].issuperset(range(start, start + 50))


@pytest.mark.parametrize("distinct_tokens", [1, 3, 10**9])
def test_each_passage_belongs_to_one_window_with_its_minhash_as_pivot(distinct_tokens):
    sizes = np.array([0, 9, 10, 11, 3000, 2, 200])
    span = 10
    offsets = sizes_to_offsets(sizes)
    hashes = mix64(np.random.default_rng(1).integers(distinct_tokens, size=offsets[-1]))
    windows = Forest(offsets, sizes, span).windows(hashes)
    starts = []
    for row, pivot, first, last in zip(*windows):
        for start in range(first, last + 1):
            row_hashes = hashes[offsets[row] :]
            assert (
                start <= pivot < start + span
                and row_hashes[pivot] == row_hashes[start : start + span].min()
            )
            starts.append((row, start))
    assert sorted(starts) == [
        (row, pos) for row, size in enumerate(sizes) for pos in range(size - 9)
    ]
    assert len(windows.rows) < 2.5 * sizes.sum() / span


def test_finds_exact_duplicates_despite_earlier_partial_matches(spark, scattered):
    rng = random.Random(1)
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(25):
        passage = generate_text(rng, rng.randint(50, 60)).split()
        for part in (passage[:35], passage[-49:], passage, passage):
            unique_token = f"#{len(texts)}"
            texts.append(
                " ".join(
                    [
                        generate_text(rng, rng.randint(0, 40)),
                        unique_token,
                        *part,
                        unique_token,
                    ]
                )
            )
    boilerplate = generate_text(rng, 70)
    long_text = generate_text(rng, 30_000)
    texts += [f"{generate_text(rng, 9)} {boilerplate}" for _ in range(200)]
    texts += [long_text, long_text.upper(), "a " * 70, f"{boilerplate} " * 3]
    matches = rows(passages.find_repeated_passages(documents(spark, enumerate(texts))))
    assert_sound_and_complete(dict(enumerate(texts)), matches)
    duplicate_doc_ids = range(len(EDGE_CASE_TEXTS) + 3, len(EDGE_CASE_TEXTS) + 100, 4)
    assert [row[0] for row in matches[:25]] == list(duplicate_doc_ids)


def test_finds_passages_with_an_edit_in_every_fifty_words(spark):
    rng, texts = random.Random(2), []
    for _ in range(150):
        words = generate_text(rng, 90).split()
        texts.append(f"{generate_text(rng, 20)} {' '.join(words)}")
        words[45] = rng.choice(["", "changed", f"{words[45]} added"])
        texts.append(f"{' '.join(words)} {generate_text(rng, 20)}")
    matches = rows(passages.find_repeated_passages(documents(spark, enumerate(texts))))
    assert_sound_and_complete(dict(enumerate(texts)), matches)
    pairs = {row[:2] for row in matches}
    assert (
        pairs <= {(copy_id, copy_id - 1) for copy_id in range(1, 300, 2)}
        and len(pairs) >= 147
    )


def find_repeated_words(texts: list[str]) -> set[tuple[int, int]]:
    """Return (doc_id, position) for each word in a passage that matches an earlier document.

    Compares all passages that share their first and last five words.
    """
    passages_by_ends = defaultdict(list)
    repeated = set()
    for doc_id, words in enumerate(map(str.split, texts)):
        for start in range(len(words) - 49):
            passage = words[start : start + 50]
            shingles, bucket = (
                count_shingles(passage),
                passages_by_ends[*passage[:5], *passage[-5:]],
            )
            candidates = (
                source_shingles
                for source_id, source_shingles in bucket
                if source_id < doc_id
            )
            if any(
                (shingles & candidate).total() >= 0.8 * (shingles | candidate).total()
                for candidate in candidates
            ):
                repeated.update((doc_id, pos) for pos in range(start, start + 50))
            bucket.append((doc_id, shingles))
    return repeated


def max_minhash_matches(*text_pair: str) -> int:
    """Return the maximum number of matching MinHash values between passages of the two texts."""

    def compute_minhashes(text: str) -> np.ndarray:
        hashes, minhashes = (
            window_hashes(passages._word_hashes(pa.array([text]))[0], 5),
            [],
        )
        for _ in range(4):
            hashes = mix64(hashes)
            minhashes.append(
                [hashes[start : start + 46].min() for start in range(len(hashes) - 45)]
            )
        return np.array(minhashes)

    left, right = map(compute_minhashes, text_pair)
    return (left[:, None] == right[:, :, None]).sum(axis=0).max()


def test_finds_near_duplicates_despite_many_earlier_partial_matches(spark, scattered):
    # The texts and their edits are synthetic.
    rng = random.Random(5)
    texts = []
    true_pairs = set()
    for group in range(30):
        words = generate_text(rng, 60).split()
        for part in [words[:40], words[20:]] * (20 if group < 3 else 1):
            filler = [f"#{len(texts)}.{pos}" for pos in range(20)]
            texts.append(" ".join([*filler[:10], *part, *filler[10:]]))
        texts.append(" ".join(words))
        words[30] = ["changed", "", f"{words[30]} added"][group % 3]
        true_pairs.add((len(texts), len(texts) - 1))
        texts.append(" ".join(words))
    matches = rows(passages.find_repeated_passages(documents(spark, enumerate(texts))))
    assert_sound_and_complete(dict(enumerate(texts)), matches)
    candidate_pairs = {
        pair
        for pair in true_pairs
        if max_minhash_matches(*(texts[doc_id] for doc_id in pair)) >= 2
    }
    pairs = {row[:2] for row in matches}
    assert (
        pairs <= true_pairs
        and len(pairs & candidate_pairs) == len(candidate_pairs) == 29
    )


def test_near_duplicate_coverage_matches_brute_force(spark):
    # The texts and their edits are synthetic.
    rng, texts = random.Random(6), []
    original = generate_text(rng, 120).split()
    for copy_id in range(60):
        edit_positions = rng.sample(range(120), 3)
        edited = (
            f"#{copy_id}" if pos in edit_positions else word
            for pos, word in enumerate(original)
        )
        texts.append(" ".join(edited))
    matches = rows(passages.find_repeated_passages(documents(spark, enumerate(texts))))
    assert_sound_and_complete(dict(enumerate(texts)), matches)
    covered = {(row[0], pos) for row in matches for pos in range(*row[2:4])}
    expected = find_repeated_words(texts)
    assert len(covered) == len(expected) and covered == expected


def test_repetitive_texts_do_not_cause_candidate_pair_explosion(spark):
    # The texts are synthetic: long runs of a few distinct words.
    rng, vocabulary = random.Random(7), "abcdefghijkl"
    texts = {
        doc_id: "".join(
            f"{word} " * rng.randint(25, 44) for word in rng.sample(vocabulary, 6)
        )
        for doc_id in range(100)
    }
    with rows_moved(spark) as row_metrics:
        matches = rows(passages.find_repeated_passages(documents(spark, texts)))
    assert_sound_and_complete(texts, matches)
    assert any(row[-1] < 1 for row in matches)
    assert row_metrics["written"] < 2 * sum(
        len(text.split()) for text in texts.values()
    )


def test_matches_source_composed_of_exact_duplicates(spark):
    # The texts and their edits are synthetic.
    rng, texts = random.Random(8), []
    for _ in range(10):
        words = generate_text(rng, 51).split()
        texts += map(" ".join, [words[:50], words[1:], words, words[:25] + words[26:]])
    matches = rows(passages.find_repeated_passages(documents(spark, enumerate(texts))))
    assert_sound_and_complete(dict(enumerate(texts)), matches)
    near_duplicates = [row[:4] for row in matches if row[-1] < 1]
    assert near_duplicates == [
        (copy_id, copy_id - 1, 0, 50) for copy_id in range(3, 40, 4)
    ]


def test_shards_comparisons_for_skewed_source(spark):
    rng = random.Random(4)
    passage = generate_text(rng, 60)
    texts = {doc_id: f"#{doc_id} {passage} #{doc_id}" for doc_id in range(1, 300)} | {
        0: passage
    }
    with as_if_large(spark):
        matches = rows(passages.find_repeated_passages(documents(spark, texts)))
    assert matches == [(doc_id, 0, 1, 61, 0, 1.0) for doc_id in range(1, 300)]


def test_removes_duplicate_passages_and_preserves_other_text(spark):
    passage = generate_text(random.Random(3), 50)
    unchanged = [
        (1, f"{passage} first"),
        (1, f"{passage} first"),
        (4, passage),
        (4, "~"),
        (5, None),
    ]
    duplicates = [(2, f"\n é  x\t{passage}\n\ny "), (3, passage), (3, passage)]
    docs_df = documents(spark, [*unchanged, *duplicates, (None, passage)])
    assert collect_ids_and_texts(passages.drop_repeated_passages(docs_df)) == [
        *unchanged[:2],
        (2, "\n é  x\ty "),
        (3, ""),
        (3, ""),
        *unchanged[2:],
        (None, passage),
    ]


def test_sample_matches_are_sound_and_complete(spark, sample_dir):
    texts = dict(
        rows(read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text"))
    )
    assert_sound_and_complete(
        texts, rows(queries.duplicate_passages(spark, sample_dir))
    )
