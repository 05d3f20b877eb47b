"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es".split(),
    "fr": "é ou ai le que ç è eau".split(),
}

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "İx É\x1c𝔘 \x00 中文 A\vB\fc",
    "a " * 3000,
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row_key edit document own_key fingerprint kept length a.b count".split()
)

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
        **dict.fromkeys(CONFLICTING_COLUMNS, pa.string()),
    }
)


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def documents(
    spark: SparkSession,
    texts: Mapping[int, str | None] | Iterable[tuple],
    partitions: int = 3,
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang]) rows, adding columns to test name collisions."""
    rows = [
        {
            **dict(zip(("doc_id", "text", "lang"), row)),
            "n_chars": row[1] and len(row[1]) or 0,
            **dict.fromkeys(CONFLICTING_COLUMNS, "mine"),
        }
        for row in (texts.items() if isinstance(texts, Mapping) else texts)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _SCHEMA)).repartition(
        partitions
    )


def pages(spark: SparkSession, rows: Iterable[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (page_id, url, html) rows, adding columns to test name collisions."""
    schema = "page_id long, url string, html string, host int, digest int, text int, wrapper int"
    pages_df = spark.createDataFrame([(*row, 1, 2, 3, 4) for row in rows], schema)
    return pages_df.repartition(partitions)


def collect_ids_and_texts(df: DataFrame) -> list[tuple]:
    """Return sorted (doc_id, text) pairs, asserting that the other columns were preserved."""
    table = df.toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    assert (table.schema.names, table.schema.types) == (_SCHEMA.names, _SCHEMA.types)
    rows = table.to_pylist()
    assert all(row["n_chars"] == len(row["text"] or "") for row in rows)
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return [(row["doc_id"], row["text"]) for row in rows]
