"""End-to-end tests for the corpus pipeline, and empty-input tests for every query."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from moodtape.execution import materialize
from moodtape.llm import queries
from moodtape.llm.documents import SCHEMAS
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ids_and_texts,
    generate_text,
)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_corpus")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_target_defect(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 30)
    footer = generate_text(rng, 6)
    texts = [generate_text(rng, 150) for _ in range(34)]
    clean = [
        *enumerate(texts[:30]),
        (30, f"{texts[30]}\n{footer}"),
        (31, generate_text(rng, 20_000)),
    ]
    with_footer = (40, f"{footer}\n{texts[31]}")
    near_duplicate = (41, texts[0].replace(" ", "  ", 1))
    contaminated = (42, f"{texts[32]} {benchmark_text}")
    null_id = (None, texts[33])
    without_footer = (40, texts[31])
    duplicate = clean[0]
    edge_cases = enumerate(EDGE_CASE_TEXTS, start=50)
    docs = documents(
        spark,
        [
            duplicate,
            *clean,
            with_footer,
            near_duplicate,
            contaminated,
            *edge_cases,
            null_id,
        ],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = spark.createDataFrame([(1, benchmark_text)], SCHEMAS["benchmark"])
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    expected_by_stage = [
        [duplicate, *clean, with_footer, near_duplicate, contaminated, null_id],
        [duplicate, *clean, without_footer, near_duplicate, contaminated, null_id],
        [*clean, without_footer, contaminated, null_id],
        [*clean, without_footer, null_id],
    ]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert collect_ids_and_texts(docs) == expected

    pieces = rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "piece", "ids")
    )
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    ids = [
        token
        for _, text in expected_by_stage[-1]
        for token in (*tokenizer.encode(text).ids, 2)
    ]
    assert np.frombuffer(b"".join(piece[2] for piece in pieces), "<u4").tolist() == ids


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_pieces,
        queries.simhash_groups,
        queries.quality_scores,
        queries.benchmark_leaks,
        queries.duplicate_passages,
        queries.archived_pages,
        queries.quality_verdicts,
        queries.deduplicated_lines,
        queries.page_texts,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []
