"""Helpers for starting a streaming query and awaiting its termination."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from moodtape.sinks.table import StoredTable


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch file limit (``files_per_batch``) and trigger interval (``every``, e.g. "1 minute").

    Without an interval, the query stops after processing all available data.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = TriggerConfig()


def run(writer: DataStreamWriter, checkpoint_dir: str, config: TriggerConfig) -> None:
    """Run a streaming query until it terminates or fails."""
    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    commit_table: StoredTable,
    config: TriggerConfig,
) -> None:
    """Call ``process_batch`` with each micro-batch and its batch ID.

    ``process_batch`` must commit the batch ID to ``commit_table`` as its final step. On restart,
    Spark replays the unfinished batch, which is skipped if it was already committed there.
    """

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if not commit_table.has_applied(batch_id):
            process_batch(batch_df, batch_id)

    run(
        stream_df.writeStream.foreachBatch(process_if_uncommitted),
        f"{commit_table.path}/checkpoint",
        config,
    )
