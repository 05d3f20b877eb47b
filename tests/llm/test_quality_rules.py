"""Test text counts and the n-gram model against pure Python, and verdicts against labels."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from moodtape.llm import ngram_model, quality_rules, queries
from moodtape.llm.documents import read_corpus_table
from moodtape.llm.quality_rules import QualityRules
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ids_and_texts,
    generate_text,
    split_words,
)


class KneserNey:
    """Recursive reference implementation of modified Kneser-Ney smoothing over byte n-grams."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(gram for text in texts for gram in self.grams(text))
        for n in range(order, 0, -1):
            freq_of_freq = Counter(counts.values())
            for k, default in enumerate(ngram_model.DEFAULT_DISCOUNTS, start=1):
                scale = freq_of_freq[1] / (
                    freq_of_freq[1] + 2 * freq_of_freq[2] or math.nan
                )
                discount = k - (k + 1) * scale * freq_of_freq[k + 1] / (
                    freq_of_freq[k] or math.nan
                )
                self.discounts[n, k] = discount if 0 < discount < k else default
            for gram, count in counts.items():
                self.followers[gram[:-1]][gram] = count
            counts = Counter(gram[1:] for gram in counts)

    def grams(self, text: str) -> list[bytes]:
        padded = b"\xff" * (self.order - 1) + text.encode()
        return [padded[i : i + self.order] for i in range(len(text.encode()))]

    def probability(self, gram: bytes) -> float:
        if not gram:
            return 1 / 256
        counts = self.followers[gram[:-1]]
        backoff_prob = self.probability(gram[1:])
        discounts = {
            key: self.discounts[len(gram), min(count, 3)]
            for key, count in counts.items()
        }
        mass = (
            counts[gram]
            - discounts.get(gram, 0)
            + sum(discounts.values()) * backoff_prob
        )
        return mass / counts.total() if counts else backoff_prob


@pytest.mark.parametrize(
    ("order", "broadcast_entries", "has_rare"),
    [(1, 10**6, False), (5, 10**6, False), (5, 2000, True), (5, 0, True)],
)
def test_log_probabilities_match_reference_kneser_ney(
    spark, scattered, monkeypatch, order, broadcast_entries, has_rare
):
    monkeypatch.setattr(ngram_model, "ENTRIES_PER_ARRAY", 4000)
    rng = random.Random(order)
    corpora = [
        [generate_text(rng, 40, lang) for _ in range(30)] + ["", "a"]
        for lang in ("en", "fr")
    ]
    corpora.append([])
    train_rows = [
        (model, text) for model, texts in enumerate(corpora) for text in texts
    ]
    train_df = spark.createDataFrame(train_rows, ["model_id", "text"])
    models = ngram_model.NgramModels.fit(train_df, order, broadcast_entries)
    n_common = len(models._common_entries().keys)
    assert models.has_rare == has_rare and n_common <= broadcast_entries
    assert not has_rare or n_common >= broadcast_entries / 2

    samples = [
        "",
        "t",
        generate_text(rng, 30),
        "",
        generate_text(rng, 30, "fr"),
        "unseen 中\x00",
        "",
    ]
    test_rows = [
        (model, i, model, text) for model in range(3) for i, text in enumerate(samples)
    ]
    test_df = spark.createDataFrame(
        test_rows * 2, ["doc_id", "row_key", "model_id", "text"]
    ).coalesce(1)
    references = [KneserNey(corpus, order) for corpus in corpora]
    expected = [
        sum(
            math.log(references[model].probability(gram))
            for gram in references[model].grams(text)
        )
        for model, *_, text in test_rows
    ]
    actual = [row[2] for row in rows(models.log_probabilities(test_df))]
    assert actual == pytest.approx(expected, rel=1e-5)
    context = b" the"[: order - 1]
    assert sum(
        references[0].probability(context + bytes([b])) for b in range(256)
    ) == pytest.approx(1)


@pytest.mark.parametrize(("count", "broadcast_entries"), [(0, 0), (40, 0), (40, 300)])
def test_joined_model_matches_broadcast_model(spark, count, broadcast_entries):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 200_000),
        *(generate_text(rng, 80) for _ in range(32)),
    ][:count]
    docs = documents(spark, zip([None, 1, 1, *range(2, count)], texts))
    rules = QualityRules(order=3, broadcast_entries=broadcast_entries)
    joined = rows(quality_rules.evaluate_quality(docs, rules))
    assert len(joined) == count
    assert not count or joined == rows(
        quality_rules.evaluate_quality(docs, QualityRules(order=3))
    )


def test_text_counts_match_reference(spark):
    def compute_expected_counts(text: str | None) -> tuple:
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        starts = [
            i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
        ]
        repeats = {start + offset for start in starts for offset in range(3)}
        symbols = sum(map((text or "").count, "#*$%&|<>"))
        return (
            len(words),
            len("".join(words)),
            symbols,
            len(lines) - len(set(lines)),
            len(repeats),
        )

    rng = random.Random(1)
    tokens = ["a", "a", "A", "é", "#|", " ", " ", " ", "\n", "\n", "\r", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(tokens, k=rng.randint(0, 80))) for _ in range(500)),
    ]
    counts_df = quality_rules.text_counts(documents(spark, enumerate(texts)))
    actual = rows(counts_df.drop("row_key", "lang", "n_spelled_words"))
    assert actual == [
        (doc_id, *compute_expected_counts(text)) for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("model_per_language", [False, True])
def test_drops_gibberish_and_filler_and_keeps_prose_in_each_language(
    spark, model_per_language
):
    rng = random.Random(2)
    languages = ["en"] * 60 + ["fr"] * 40
    good = [
        (doc_id, generate_text(rng, 150, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    good += [
        (100, generate_text(rng, 50), None),
        (101, generate_text(rng, 30_000), "en"),
        good[0],
    ]
    good += [(None, generate_text(rng, 150), "en")]
    # Synthetic texts, deliberately corrupted for the test.
    gibberish = " ".join("".join(rng.choices("zqxjkvw0189", k=6)) for _ in range(80))
    filler = " ".join(rng.choices("th er on an re he in ed".split(), k=60))
    bad = [(1, gibberish, "en"), (200, gibberish, "en"), (201, filler, "en")]
    bad.append((202, generate_text(rng, 49), "en"))
    bad += [
        (203, " ".join("-" * size for size in range(1, 61)), "xx"),
        (None, "short", "en"),
    ]
    bad += enumerate(EDGE_CASE_TEXTS, start=300)
    mislabelled = [(400, generate_text(rng, 150, "fr"), "en")]

    rules = QualityRules(model_per_language=model_per_language)
    filtered_df = quality_rules.drop_low_quality_documents(
        documents(spark, good + bad + mislabelled), rules
    )
    expected = good if model_per_language else good + mislabelled
    assert Counter(collect_ids_and_texts(filtered_df)) == Counter(
        row[:2] for row in expected
    )


def test_verdicts_match_labels_on_sample_data(spark, sample_dir):
    verdicts = queries.quality_verdicts(spark, sample_dir)
    labelled = verdicts.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    ).toPandas()
    assert not labelled[labelled.base_failed].kept.any()
    pass_rate = labelled[~labelled.base_failed].groupby("quality").kept.mean()
    assert pass_rate[1] > 0.99 and pass_rate[0] < 0.2
