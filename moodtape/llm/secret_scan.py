"""Secret detection using high-recall regex matching followed by a random forest classifier.

The regex matches any long token-like string and any value assigned to a name. Most matches are
false positives: long words, checksums, identifiers, placeholders. A random forest trained on
labelled findings separates these from secrets using length, character class transitions,
dictionary coverage, file path and surrounding words.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise, product

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    col,
    collect_set,
    concat,
    desc,
    floor,
    left,
    lit,
    log2,
    struct,
    zip_with,
)

from moodtape.execution import working_tables
from moodtape.llm.arrays import Words
from moodtape.llm.batches import (
    Batches,
    Columns,
    iter_chunks,
    columns_of,
    map_chunks,
    map_partitions,
    rows_to_columns,
)
from moodtape.llm.documents import (
    select_id_and_text,
    row_key,
    whole_text,
    with_edited_text,
)
from moodtape.llm.sampling import sample_by_hash

MAX_EXAMPLES = 50_000
DICTIONARY_WORDS = 20_000
CONTEXT_CHARS = 48

# Matches a private key, a password in a URL, a value assigned to a name, or any long token. To keep
# the scan linear, possessive quantifiers prevent backtracking, and a token that is itself an
# assignment target is consumed and then skipped.
_CANDIDATE_PATTERN = re.compile(
    r"""
    -----BEGIN[ A-Z]{0,20}\ PRIVATE\ KEY-----\s*+(?=[A-Za-z0-9+/=\s]{16})
      ([A-Za-z0-9+/=]++(?:\s++[A-Za-z0-9+/=]++)*+)\s*+-----END
    | ://[^\s/:@]++:([^\s/@]{4,}+)@
    | [:=][ \t]{0,8}["']?(?!//|-----)([!#-&*+\--:=?-Z^-z~]{8,}+)
    | (?<![\w+/-])([\w+/-]{20,}+(?:\.[\w-]{10,}+)*+)
      (?P<is_name>(?=[ \t]{0,8}[:=][ \t]{0,8}["']?[\w+/]))?
    """,
    re.ASCII | re.VERBOSE,
)
_CHAR_CLASSES = "aA0."
_CHAR_CLASS_TABLE = str.maketrans(
    string.ascii_letters + string.digits + string.punctuation + string.whitespace,
    "a" * 26 + "A" * 26 + "0" * 10 + "." * len(string.punctuation + string.whitespace),
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[:=@]")
# Credential keywords. They also map to one shared feature, so the model generalises across them.
_CREDENTIAL_WORDS = frozenset(
    "apikey auth bearer credential credentials key pass passwd password pwd secret token".split()
)
_FINDING_COLUMNS = ("start", "end", "candidate", "before", "after")
_CANDIDATE_SCHEMA = (
    "doc_id long, row_key long, path string, start long, end long, candidate string, "
    "before string, after string"
)
_FEATURE_SCHEMA = "shape array<double>, context array<string>"


def find_candidates(docs: DataFrame, path_column: str = "source") -> DataFrame:
    """Return each candidate secret with its ``path`` and its ``before`` and ``after`` context.

    ``start`` and ``end`` are code point offsets. Null or empty text yields no candidates. Add a
    ``label`` column (1 for a real secret, 0 for a false positive) to train a ``SecretFilter``.
    """
    return map_chunks(
        _select_text_and_path(docs, path_column), _extract_candidates, _CANDIDATE_SCHEMA
    )


def common_words(docs: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    """Build a dictionary of the corpus's most frequent words of 4 to 16 ASCII letters."""

    def count_words(chunk: pa.RecordBatch) -> Columns:
        words = Words.of(pc.ascii_lower(chunk["text"]))
        lengths = pc.binary_length(words.vocabulary).to_numpy()
        is_word = pc.ascii_is_alpha(words.vocabulary).to_numpy(zero_copy_only=False)
        is_word &= (lengths >= 4) & (lengths <= 16)
        counts = np.bincount(words.ids, minlength=len(lengths))
        return {"word": words.vocabulary.filter(is_word), "uses": counts[is_word]}

    counts = map_chunks(
        docs.select(whole_text()), count_words, "word string, uses long", "text", 2**23
    )
    with working_tables(docs.sparkSession) as persist:
        totals = persist(counts.groupBy("word").agg(F.sum("uses").alias("uses")))
        # Before sorting, use a frequency histogram to prune words too rare to make the top `size`.
        bucket = floor(log2("uses"))
        histogram = sorted(totals.groupBy(bucket).count().collect(), reverse=True)
        cumulative = zip(histogram, accumulate(n_words for _, n_words in histogram))
        min_bucket = next((row[0] for row, n_words in cumulative if n_words >= size), 0)
        ranked = totals.filter(bucket >= min_bucket).orderBy(desc("uses"), "word")
        return [row.word for row in ranked.limit(size).collect()]


@dataclass(frozen=True)
class SecretFilter:
    """A trained random forest and the dictionary used to compute its features."""

    forest: PipelineModel | None
    dictionary: Sequence[str]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str],
        n_trees: int = 40,
        max_examples: int = MAX_EXAMPLES,
    ) -> SecretFilter:
        """Train on rows with ``candidate``, ``before``, ``after``, ``path`` and ``label``.

        Null strings are treated as empty. Duplicates and labels other than 0 and 1 are dropped, and
        at most ``max_examples`` rows are sampled by hash. If either class is missing, no model is
        trained and the filter reports every candidate as a secret.
        """
        text_columns = ("candidate", "before", "after", "path")
        labelled = (
            findings.filter(col("label").isin(0, 1))
            .select(*map(whole_text, text_columns), col("label").cast("double"))
            .distinct()
        )
        examples = sample_by_hash(labelled, max_examples, *text_columns, "label")

        def extract_features(batches: Batches) -> Iterator[Columns]:
            return map(_FeatureExtractor(dictionary), map(columns_of, batches))

        stages = [
            CountVectorizer(
                inputCol="context", outputCol="words", vocabSize=160, binary=True
            ),
            VectorSizeHint(inputCol="shape", size=len(_FeatureExtractor(()).shape(""))),
            VectorAssembler(inputCols=["shape", "words"], outputCol="features"),
            RandomForestClassifier(
                numTrees=n_trees, maxDepth=20, featureSubsetStrategy="onethird", seed=1
            ),
        ]
        with working_tables(findings.sparkSession) as persist:
            train_df = persist(
                map_partitions(
                    examples, extract_features, f"label double, {_FEATURE_SCHEMA}"
                )
            )
            if train_df.agg(F.max("label") - F.min("label")).first()[0] != 1:
                return cls(None, dictionary)
            return cls(Pipeline(stages=stages).fit(_with_vector(train_df)), dictionary)

    def find_secrets(
        self, docs: DataFrame, path_column: str = "source", min_probability: float = 0.5
    ) -> DataFrame:
        """Return the ``doc_id``, ``row_key``, span, ``preview`` and ``probability`` of each secret.

        The preview shows only a secret's first three characters. A null path is treated as empty,
        and rows with a null or duplicate id are scanned like any others.
        """
        dictionary = docs.sparkSession.sparkContext.broadcast(self.dictionary)

        def scan_partition(batches: Batches) -> Iterator[Columns]:
            return map(
                _FeatureExtractor(dictionary.value),
                map(_extract_candidates, iter_chunks(batches)),
            )

        findings = map_partitions(
            _select_text_and_path(docs, path_column),
            scan_partition,
            f"{_CANDIDATE_SCHEMA}, {_FEATURE_SCHEMA}",
        )
        if self.forest is None:
            findings = findings.withColumn("probability", lit(1.0))
        else:
            findings = self.forest.transform(_with_vector(findings))
            findings = findings.withColumn(
                "probability", vector_to_array(col("probability"))[1]
            )
        preview = concat(left("candidate", lit(3)), lit("...")).alias("preview")
        return findings.filter(col("probability") >= min_probability).select(
            "doc_id", "row_key", "start", "end", preview, "probability"
        )


def redact(docs: DataFrame, secrets: DataFrame, marker: str = "[SECRET]") -> DataFrame:
    """Return all rows of ``docs`` with each secret replaced by ``marker``."""
    spans = array_sort(collect_set(struct("start", "end"))).alias("edit")

    def mask_spans(text: Column, secret_spans: Column) -> Column:
        starts = concat(array(lit(0)), secret_spans["end"]).cast("array<int>")
        ends = concat(secret_spans["start"], array(F.length(text))).cast("array<int>")
        segments = zip_with(
            starts, ends, lambda start, end: text.substr(start + 1, end - start)
        )
        return array_join(segments, marker)

    return with_edited_text(
        docs, secrets.groupBy("doc_id", "row_key").agg(spans), mask_spans
    )


def _select_text_and_path(docs: DataFrame, path_column: str) -> DataFrame:
    return select_id_and_text(docs, row_key(), whole_text(path_column).alias("path"))


def _with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("shape", array_to_vector(col("shape")))


def _extract_candidates(chunk: pa.RecordBatch) -> Columns:
    row_indices, findings = [], []
    for row_index, text in enumerate(chunk["text"].to_pylist()):
        for match in _CANDIDATE_PATTERN.finditer(text):
            if match.lastgroup == "is_name":
                continue
            start, end = match.span(match.lastindex)
            before = text[max(start - CONTEXT_CHARS, 0) : start]
            after = text[end : end + CONTEXT_CHARS]
            row_indices.append(row_index)
            findings.append((start, end, text[start:end], before, after))
    source_rows = chunk.drop_columns("text").take(pa.array(row_indices, pa.int64()))
    finding_columns = {
        name: pa.array(values)
        for name, values in rows_to_columns(findings, _FINDING_COLUMNS).items()
    }
    return {**columns_of(source_rows), **finding_columns}


class _FeatureExtractor:
    """Adds feature columns to a batch of findings."""

    def __init__(self, dictionary: Sequence[str]):
        self._words = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in dictionary:
            self._words.add_word(word.lower())
        self._words.make_automaton()

    def __call__(self, findings: Columns) -> Columns:
        context_columns = (
            findings[name].to_pylist() for name in ("before", "after", "path")
        )
        return {
            **findings,
            "shape": list(map(self.shape, findings["candidate"].to_pylist())),
            "context": list(map(_context_tokens, *context_columns)),
        }

    def shape(self, candidate: str) -> list[float]:
        """Compute length, entropy, dictionary coverage, and character and transition ratios."""
        size = max(len(candidate), 1)
        classes = candidate.translate(_CHAR_CLASS_TABLE)
        transitions = Counter(pairwise(classes))
        char_deltas = Counter(
            second - first for first, second in pairwise(map(ord, candidate))
        )
        covered = set()
        for end, length in (
            self._words.iter(candidate.lower()) if len(self._words) else ()
        ):
            covered.update(range(end - length, end))
        return [
            len(candidate),
            sum(
                count / size * math.log2(size / count)
                for count in Counter(candidate).values()
            ),
            len(covered) / size,
            char_deltas[0] / size,
            char_deltas[1] / size,
            sum(map(candidate.count, string.hexdigits + "-")) / size,
            *(classes.count(char_class) / size for char_class in _CHAR_CLASSES),
            *(transitions[pair] / size for pair in product(_CHAR_CLASSES, repeat=2)),
        ]


def _context_tokens(before: str, after: str, path: str) -> list[str]:
    """Return tokens for the nearest words on each side and the path, splitting identifiers."""
    preceding = [word.lower() for word in _NAME_WORD.findall(before)[-3:]]
    words_by_prefix = {
        "before": preceding,
        "named": ["no" if _CREDENTIAL_WORDS.isdisjoint(preceding) else "yes"],
        "after": _NAME_WORD.findall(after)[:1],
        "path": _NAME_WORD.findall(path),
    }
    return [
        f"{prefix} {word.lower()}"
        for prefix, words in words_by_prefix.items()
        for word in words
    ]
