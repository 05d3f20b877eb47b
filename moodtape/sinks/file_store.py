"""Versioned copies of the boards' CSV files, for jobs that edit files rather than typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, sha2

from moodtape.operators.dedupe import keep_last
from moodtape.sinks.table import StoredTable
from moodtape.sources.csv_text import FILE_KEY
from moodtape.sources.tables import SCHEMAS


class FileStore:
    """Append-only store with one row per file revision, so an edit writes only changed files."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            SCHEMAS["csv_files"] + ", revision bigint, written_by string, source string"
        )
        self._table = StoredTable(spark, path, schema, FILE_KEY, period=None)

    def read(self) -> DataFrame:
        """Return each file's latest revision. ``written_by`` names the editing job, if any."""
        revisions_df = self._table.read()
        if self._table.version <= 1:
            return revisions_df
        return keep_last(revisions_df, ["file_id", *FILE_KEY], ["revision"])

    def take_in(self, files_df: DataFrame) -> None:
        """Ingest files that are new or have changed since they were last ingested.

        A changed file becomes the latest revision, superseding earlier edits. Others keep theirs.
        """
        key_cols = ["file_id", *FILE_KEY]
        content_hash = sha2("file_text", 256)
        ingested_df = (
            self._table.read()
            .filter("written_by IS NULL")
            .select(*key_cols, "revision", "source")
        )
        files_df = files_df.withColumn("source", content_hash)
        self.put(
            files_df.join(
                keep_last(ingested_df, key_cols, ["revision"]),
                [*key_cols, "source"],
                "anti",
            ),
            None,
        )

    def put(self, files_df: DataFrame, written_by: str | None) -> None:
        """Append a new revision of each given file in one atomic commit."""
        revision = self._table.version + 1
        audit_cols = {
            "revision": lit(revision),
            "written_by": lit(written_by).cast("string"),
        }
        if written_by:
            audit_cols["source"] = lit(None).cast("string")
        self._table.append(files_df.withColumns(audit_cols))
