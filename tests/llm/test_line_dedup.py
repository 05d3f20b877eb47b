"""Test line deduplication against a reference that maps each line to its first document."""

from __future__ import annotations

import hashlib
import random

import zstandard

from moodtape.llm import line_dedup, queries
from moodtape.llm.documents import read_corpus_table
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    collect_ids_and_texts,
    generate_text,
)


def expected_deduplicated_lines(texts: dict[int, str | None]) -> dict[int, list[str]]:
    first_doc_by_key, lines_by_doc = {}, {}
    for doc_id, text in sorted(texts.items()):
        keyed_lines = [
            (ascii_lower(line.strip(" \t\r\v\f")), line)
            for line in (text or "").split("\n")
        ]
        lines_by_doc[doc_id] = [
            line
            for key, line in keyed_lines
            if len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id
        ]
    return lines_by_doc


def test_keeps_duplicate_line_only_in_first_document(spark, scattered):
    rng = random.Random(1)
    pool = ["on every page"] * 20 + [
        "On EVERY page\r",
        "É" * 10,
        "é" * 10,
        " 𝔘23456789 ",
        "",
    ]
    pool += [" on every page", *(generate_text(rng, 3) for _ in range(60))]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(pool, k=rng.randint(1, 12))) for _ in range(2000)),
    ]
    texts += ["\n".join(rng.choices(pool, k=20_000)), "on every page\n" * 100]
    texts_by_id = dict(
        zip([*rng.sample(range(-5000, 5000), len(texts) - 1), -9999], texts)
    )
    assert collect_ids_and_texts(
        line_dedup.drop_duplicate_lines(documents(spark, texts_by_id))
    ) == [
        (doc_id, texts_by_id[doc_id] and "\n".join(lines))
        for doc_id, lines in expected_deduplicated_lines(texts_by_id).items()
    ]


def test_bitmaps_handle_duplicate_and_null_ids(spark):
    line = "a shared line"
    texts = [
        (1, line),
        (1, line),
        (2, f"x\n{line}\ny"),
        (2, f"{line}\nz"),
        (None, line),
    ]
    docs_df = documents(spark, texts)
    bitmaps_df = line_dedup.build_keep_bitmaps(docs_df)
    actual = rows(bitmaps_df.drop("row_key"))
    assert [
        (*counts, zstandard.decompress(bitmap)[0]) for *counts, bitmap in actual
    ] == [
        (1, 1, 0, 0b10000000),
        (2, 2, 1, 0b01000000),
        (2, 3, 1, 0b10100000),
        (None, 1, 0, 0b10000000),
    ]
    deduplicated = collect_ids_and_texts(line_dedup.apply_bitmaps(docs_df, bitmaps_df))
    assert deduplicated == [(1, line), (1, line), (2, "x\ny"), (2, "z"), (None, line)]


def test_sample_matches_reference_deduplication(spark, sample_dir):
    texts = dict(
        rows(read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text"))
    )
    expected = []
    for doc_id, lines in expected_deduplicated_lines(texts).items():
        n_lines = texts[doc_id].count("\n") + 1
        digest = hashlib.sha256("\n".join(lines).encode())
        expected.append((doc_id, n_lines, n_lines - len(lines), digest.hexdigest()))
    assert rows(queries.deduplicated_lines(spark, sample_dir)) == expected
