"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
but the last preserve the input schema, including extra columns. Null text is treated as empty,
empty input produces empty output, and ties and duplicates resolve to the smallest ``doc_id``.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from moodtape.execution import releasing_copies, working_tables
from moodtape.llm import decontamination, line_dedup, packing, quality_rules, simhash
from moodtape.llm.documents import read_corpus_table
from moodtape.llm.queries import END_ID, SEQUENCE_TOKENS, default_tokenizer
from moodtape.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outside their language's perplexity range."""
    return quality_rules.drop_low_quality_documents(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines of ten or more characters seen in an earlier document. Keeps all documents."""
    return line_dedup.drop_duplicate_lines(docs, min_chars=10)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster, linking SimHash fingerprints within Hamming distance 2."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a sequence."""
    return packing.pack_documents(docs, default_tokenizer(), SEQUENCE_TOKENS, END_ID)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with working_tables(spark) as materializer:
        for _, stage in cleaning_stages:
            with releasing_copies(spark):
                docs = materializer(stage(spark, docs, sf_dir))
        # Packing materializes its chunks eagerly, so its result outlives these temporary tables.
        return last_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    pieces = run(build_session(), arguments.tables)
    packing.assemble_sequences(pieces).write.parquet(arguments.output)
