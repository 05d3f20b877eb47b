"""Test the k-NN quality classifier against brute-force search and held-out labels."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from moodtape.llm import queries
from moodtape.llm.documents import read_corpus_table
from moodtape.llm.quality_classifier import NeighbourModel
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def test_blockwise_scores_match_brute_force_knn(spark):
    rng = random.Random(1)
    texts = [
        generate_text(rng, rng.randint(20, 60)).replace(" ", sep)
        for sep in [" ", "!! "] * 300
    ]
    labels = [(n, int(n % 2 == 0 or rng.random() < 0.2)) for n in range(600)]
    docs = documents(spark, enumerate(texts), partitions=1)
    model = NeighbourModel.fit(
        docs, spark.createDataFrame(labels, ["doc_id", "label"]), 12, 100
    )
    assert model.vectors.shape == (100, 12)

    similarities = model.embed(pa.array(texts)).astype(float) @ model.vectors.T
    nearest = np.argsort(-similarities, axis=1)[:, :6]
    top_k = np.take_along_axis(similarities, nearest, axis=1)
    expected = np.average(
        model.labels[nearest[:, :5]], axis=1, weights=1 / (1.01 - top_k[:, :5])
    )
    no_tie = top_k[:, 4] - top_k[:, 5] > 1e-6
    actual = np.array([score for _, score in rows(model.score(docs, neighbours=5))])
    assert no_tie.mean() > 0.9 and actual[no_tie] == pytest.approx(
        expected[no_tie], abs=1e-3
    )


def test_scores_edge_case_rows_and_includes_tied_neighbours(spark):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x"),
        (20, "$$ $$"),
        (20, "$$ $$"),
        (21, "$$ $$"),
    ]
    texts.append((22, generate_text(random.Random(1), 300_000)))
    labels = [(20, 1), (20, 1), (21, 0), (4, None), (None, 1), (99, 1), (6, 1)]
    docs = documents(spark, texts)
    labels_df = spark.createDataFrame(labels, ["doc_id", "label"])
    scores = rows(NeighbourModel.fit(docs, labels_df).score(docs, neighbours=1))
    assert len(scores) == len(texts) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[21] == pytest.approx(0.5)
    untrained = NeighbourModel.fit(docs, labels_df.limit(0))
    assert {score for _, score in rows(untrained.score(docs))} == {0.5}


def test_predicts_holdout_set_without_label_leakage(spark, sample_dir, tmp_path):
    labels = read_corpus_table(spark, sample_dir, "labels")
    y_true = dict(rows(labels.drop("toxic")))
    scores = rows(queries.quality_scores(spark, sample_dir))
    assert all(
        holdout == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, holdout, *_ in scores
    )
    correct = [
        y_true[doc] == pred
        for doc, holdout, _, pred in scores
        if holdout and doc in y_true
    ]
    assert np.mean(correct) > 0.97

    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    is_holdout = col("doc_id").isin(
        [doc_id for doc_id, holdout, *_ in scores if holdout]
    )
    flipped = when(is_holdout, 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    assert rows(queries.quality_scores(spark, str(tmp_path))) == scores
