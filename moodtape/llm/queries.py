"""Full-table queries for each operator, taking a Spark session and a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2

from moodtape.llm import (
    decontamination,
    extraction,
    line_dedup,
    packing,
    passages,
    quality_rules,
    simhash,
    warc,
)
from moodtape.llm.documents import select_id_and_text, read_corpus_table, row_key
from moodtape.llm.quality_classifier import NeighbourModel
from moodtape.llm.tokens import token_pieces
from moodtape.session import resolve_store_dir

SEQUENCE_TOKENS = 1024
END_ID = 2
QUALITY_THRESHOLD = 0.3


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document piece's position in a training sequence and its token id checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = token_pieces(
        docs, tokenizer_path or default_tokenizer(), SEQUENCE_TOKENS, END_ID
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of 20% of the ids from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    model = NeighbourModel.fit(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and its position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_leaks(docs, benchmark).drop("row_key")


def duplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passages of 50+ words duplicated from an earlier document, with their source."""
    return passages.find_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return the record metadata."""
    path = resolve_store_dir(spark, store_dir)
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and perplexity, and whether it passes the quality rules."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return quality_rules.evaluate_quality(docs).drop("row_key")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate line count and a digest of its deduplicated text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    texts = select_id_and_text(docs, row_key())
    bitmaps = line_dedup.build_keep_bitmaps(docs, min_chars=10)
    join_condition = texts.doc_id.eqNullSafe(bitmaps.doc_id) & (
        texts.row_key == bitmaps.row_key
    )
    deduped_text = line_dedup.kept_text(col("text"), col("keep_bitmap"))
    return texts.join(bitmaps.hint("shuffle_hash"), join_condition).select(
        texts.doc_id,
        "n_lines",
        "n_dropped",
        sha2(deduped_text, 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extraction.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
