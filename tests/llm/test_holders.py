"""Test hash postings against a brute-force inverted index."""

from __future__ import annotations

import random
from collections import defaultdict
from unittest.mock import patch

from moodtape.llm import holders
from moodtape.llm.batches import columns_to_numpy
from moodtape.llm.holders import Postings
from tests.compare import rows


def test_joins_each_occurrence_to_its_hash_postings_across_blocks(spark, scattered):
    rng = random.Random(1)
    postings_by_hash = defaultdict(list)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(900)]
    occurrences = [
        (rng.choice(hashes) if pos else hashes[0], doc_id, pos, rng.random() < 0.8)
        for doc_id in range(-20, 80)
        for pos in range(15)
    ]
    for hash_value, doc_id, pos, is_indexed in occurrences:
        if is_indexed:
            postings_by_hash[hash_value].append((doc_id, pos))
    expected = [
        (doc_id, pos, len(postings), *postings[0], postings[-1][0])
        for hash_value, doc_id, pos, _ in occurrences
        if (postings := postings_by_hash[hash_value])
        and postings[0][0] < postings[-1][0]
    ]

    def build_postings(block):
        return Postings.of(
            *columns_to_numpy(block, "hash", "doc_id", "place", "is_held")
        )

    def join_postings(block, shared_postings):
        hash_values, ids, positions = columns_to_numpy(block, "hash", "doc_id", "place")
        matched, entries = shared_postings.find(hash_values)
        return [
            {
                "doc_id": ids[matched],
                "place": positions[matched],
                **shared_postings.take(entries)._asdict(),
            }
        ]

    occurrences_df = spark.createDataFrame(
        occurrences, "hash long, doc_id long, place long, is_held boolean"
    )
    schema = "doc_id long, place long, counts long, earliest long, at long, last long"
    with patch.object(holders, "HASHES_PER_BLOCK", 40):
        result_df = holders.map_with_postings(
            occurrences_df, len(occurrences), build_postings, join_postings, schema
        )
    assert sorted(rows(result_df)) == expected
