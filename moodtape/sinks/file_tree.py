"""Write a table of file contents to individual files from the executors."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from moodtape.execution import materialize
from moodtape.operators.dedupe import keep_last
from moodtape.session import add_package_to_worker_path
from moodtape.sinks.files import Folder
from moodtape.sources.csv_text import FILE_KEY

_SAFE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,99}\z"
_READ_BACK_SCHEMA = pa.schema(
    {"file_id": pa.int64(), "byte_count": pa.int64(), "sha256": pa.string()}
)


def write_file_tree(files_df: DataFrame, root: str) -> DataFrame:
    """Write each ``file_text``, unchanged, to ``<root>/<board_id>/<folder>/<file_name>``.

    Returns each ``file_id`` with its ``state``: ``refused`` if a name risks path traversal or isn't
    portable, and ``superseded`` if a higher id has the same path. A ``written`` file also has its
    ``path`` relative to the root, and the ``byte_count`` and ``sha256`` of the content read back.

    Each file is replaced atomically, so readers never see a partial file, even after a failure, and
    task retries are idempotent. Other files in the tree are left unchanged.
    """
    spark = files_df.sparkSession
    add_package_to_worker_path(spark)
    output_dir = Folder(spark, root)

    def write_file(file_id: int, path: str, content: bytes) -> dict:
        output_dir.write(path, content)
        with output_dir.open(path) as stream:
            stored_bytes = stream.read()
        return dict(
            zip(
                _READ_BACK_SCHEMA.names,
                (file_id, len(stored_bytes), hashlib.sha256(stored_bytes).hexdigest()),
            )
        )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [write_file(**row) for row in batch.to_pylist()], _READ_BACK_SCHEMA
            )

    is_safe = col("folder").rlike(_SAFE_NAME_PATTERN) & col("file_name").rlike(
        _SAFE_NAME_PATTERN
    )
    path = when(is_safe & col("board_id").isNotNull(), concat_ws("/", *FILE_KEY))
    content = coalesce("file_text", lit("")).cast("binary")
    contents_df = files_df.select(
        "file_id", path.alias("path"), content.alias("content")
    )
    latest_df = keep_last(contents_df.filter("path IS NOT NULL"), ["path"], ["file_id"])
    report_df = materialize(
        latest_df.mapInArrow(
            write_batches, "file_id long, byte_count long, sha256 string"
        )
    )

    is_written = col("sha256").isNotNull()
    state = when(col("path").isNull(), "refused").when(is_written, "written")
    return contents_df.join(report_df, "file_id", "left").select(
        "file_id",
        state.otherwise("superseded").alias("state"),
        when(is_written, col("path")).alias("path"),
        "byte_count",
        "sha256",
    )
