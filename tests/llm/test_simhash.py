"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

from __future__ import annotations

import random
from contextlib import nullcontext
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import bit_count, col
from xxhash import xxh64_intdigest

from moodtape.execution import working_tables
from moodtape.llm import queries, simhash
from moodtape.llm.components import connected_components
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
from tests.scale import as_if_large


def fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text or ""))
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(
        words
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_components(nodes, edges) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            groups |= dict.fromkeys(
                groups[left] | groups[right], groups[left] | groups[right]
            )
    return {node: min(group) for node, group in groups.items()}


def cluster_by_brute_force(
    texts: dict[int, str | None], max_distance: int
) -> list[tuple]:
    hashes = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    distances = {
        (a, b): (hashes[a] ^ hashes[b]).bit_count() for a, b in combinations(hashes, 2)
    }
    roots = find_connected_components(
        hashes, [pair for pair, dist in distances.items() if dist <= max_distance]
    )
    return sorted((doc_id, hashes[doc_id], root) for doc_id, root in roots.items())


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_groups_of_incrementally_edited_texts_match_brute_force(
    spark, scattered, distance
):
    rng = random.Random(distance)
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(4):
        words = generate_text(rng, 300).split()
        for _ in range(50):
            words[rng.randrange(300)] = generate_text(rng, 1).upper()
            texts.append(" ".join(words))
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    actual = rows(
        simhash.near_duplicate_groups(
            documents(spark, texts_by_id), max_distance=distance
        )
    )
    assert [(a, bits % 2**64, b) for a, bits, b in actual] == cluster_by_brute_force(
        texts_by_id, distance
    )


def test_grid_distance_is_l1_of_bit_counts_and_at_most_hamming_distance(spark):
    pairs = [(a << 60, b << 60) for a in range(-8, 8) for b in range(-8, 8)]
    points = (simhash.segment_counts(col(name)) for name in "ab")
    distance = bit_count(next(points).bitwiseXOR(next(points))).alias("gap")
    for a, b, actual in rows(
        spark.createDataFrame(pairs, "a long, b long").select("*", distance)
    ):
        counts = [
            ((a >> i & 3).bit_count(), (b >> i & 3).bit_count())
            for i in range(0, 64, 2)
        ]
        assert (
            actual
            == sum(abs(x - y) for x, y in counts)
            <= ((a ^ b) % 2**64).bit_count()
        )


@pytest.mark.parametrize("distance", [1, 2, 3])
@pytest.mark.parametrize(("unsure_bits", "chance"), [(10, 0.5), (20, 0.3), (64, 0.04)])
def test_splitting_dense_cells_preserves_all_close_pairs(distance, unsure_bits, chance):
    rng = np.random.default_rng(distance)
    flips = rng.random((2000, unsure_bits)) < chance
    hashes = rng.permutation(np.unique(flips @ (1 << np.arange(64 - unsure_bits, 64))))
    nodes = np.arange(len(hashes))
    cells = np.searchsorted([20, 400], nodes)
    actual = np.hstack(
        [*simhash.find_close_pairs(cells, np.array([cells, hashes, nodes]), distance)]
    )
    is_close = np.bitwise_count((hashes ^ hashes[:, None]).view(np.uint64)) <= distance
    expected = np.argwhere(np.triu(is_close & (cells == cells[:, None]), 1))
    assert np.bincount(cells).max() > 3 * simhash.DENSE_CELL_THRESHOLD and len(expected)
    assert np.array_equal(np.unique(np.sort(actual, axis=0).T, axis=0), expected)


@pytest.mark.parametrize("is_large", [False, True])
def test_connected_components_of_path_star_and_random_graphs(
    spark, scattered, is_large
):
    rng = random.Random(3)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(400, 600))]
    edges += [tuple(rng.choices(range(1000, 1200), k=2)) for _ in range(120)]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    with as_if_large(spark) if is_large else nullcontext(), working_tables(
        spark
    ) as materialize:
        edges_df = spark.createDataFrame(edges, "node long, parent long")
        actual = rows(connected_components(edges_df, materialize))
    assert actual == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    texts = [
        (5, "a b c"),
        (5, "a b c"),
        (6, "A  b c"),
        (6, "d e f"),
        (7, "d e f"),
        (8, "g h i"),
    ]
    texts += [(None, "a b c"), (None, "a b c"), (None, "x"), (3, None), (4, "")]
    assert collect_ids_and_texts(
        simhash.drop_near_duplicates(documents(spark, texts))
    ) == [
        (3, None),
        (5, "a b c"),
        (8, "g h i"),
        (None, "a b c"),
        (None, "x"),
    ]


def test_groups_match_brute_force_on_sample_data(spark, sample_dir):
    texts = dict(
        rows(read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text"))
    )
    expected = [
        (doc_id, f"{bits:016x}", root)
        for doc_id, bits, root in cluster_by_brute_force(texts, 2)
    ]
    assert rows(queries.simhash_groups(spark, sample_dir)) == expected
