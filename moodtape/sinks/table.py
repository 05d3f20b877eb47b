"""Parquet-backed tables with atomic appends and upserts."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import replace
from typing import Any, Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, lit, struct, year
from pyspark.sql.types import StructType

from moodtape.execution import cached
from moodtape.operators.dedupe import keep_last
from moodtape.sinks.commits import CommitLog

MAX_FOLDERS_PER_PERIOD = 64

PartitionSpec = Literal["month", "day"] | Column | None


class MergeRule(NamedTuple):
    """Merge rows by key, keeping the last row by ``order`` and summing the ``summed`` columns.

    ``unless`` names a tombstone column. A key is treated as deleted if its last row has it set.
    """

    keys: Sequence[str]
    order: Sequence[str]
    summed: Sequence[str] = ()
    unless: str | None = None

    def __call__(self, df: DataFrame) -> DataFrame:
        if not self.summed:
            return keep_last(df, self.keys, self.order).select(df.columns)
        other_cols = df.drop(*self.keys, *self.order, *self.summed).columns
        last_row = F.max(struct(*self.order, *other_cols)).alias("last")
        merged = df.groupBy(*self.keys).agg(
            last_row, *(F.sum(c).alias(c) for c in self.summed)
        )
        return merged.select(*self.keys, "last.*", *self.summed).select(df.columns)

    def standing(self, merged: DataFrame) -> DataFrame:
        """Filter tombstones out of the merged rows."""
        return merged.filter(~col(self.unless)) if self.unless else merged


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of the table at ``path``. Intended for downstream consumers."""
    commit = CommitLog(spark, path).latest()
    if not commit.folders:
        raise FileNotFoundError(f"no rows are stored at {path}")
    df = spark.read.parquet(*(f"{path}/{folder}" for folder in commit.folders))
    if "fold" not in commit.notes:
        return df
    merge_rule = MergeRule(**commit.notes["fold"])
    return merge_rule.standing(merge_rule(df))


class StoredTable:
    """A table optionally partitioned by the month or day of ``date``, or by an integer expression.

    A write touches only the affected partitions (``periods``) and records ``progress``, a run or
    batch ID, in the same commit. Writes are atomic: after a failure, :meth:`has_applied` reports
    whether the write was committed. Changes to the ``notes`` metadata are committed with the next
    write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        period: PartitionSpec = "month",
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.period = period
        self._log = CommitLog(spark, path)
        self._commit = self._log.latest()
        self.notes: dict[str, Any] = dict(self._commit.notes)

    @property
    def is_empty(self) -> bool:
        return not self._commit.folders

    @property
    def version(self) -> int:
        return self._commit.number

    @property
    def folders(self) -> list[str]:
        return self._commit.folders

    @property
    def content_id(self) -> int:
        """A checksum that changes when data is written, but not on progress-only commits."""
        return zlib.crc32(" ".join(self.folders).encode())

    @property
    def progress(self) -> int | None:
        return self._commit.progress

    def go_back(self, folders: list[str]) -> None:
        """Roll back to an earlier set of folders. Readers see no change until the next write."""
        self._commit = replace(self._commit, folders=folders)

    def has_applied(self, progress: int) -> bool:
        """Return whether the given run or batch, or a later one, is already committed."""
        return self.progress is not None and self.progress >= progress

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (default: all), isolated from later writes."""
        paths = [
            f"{self.path}/{folder}"
            for folder in self._commit.folders
            if periods is None or _parse_partition_value(folder) in periods
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def periods_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct partition values in ``df``. The date range bounds their number."""
        return {row[0] for row in df.select(self._period_column()).distinct().collect()}

    def append(self, df: DataFrame, progress: int | None = None) -> None:
        """Append rows, creating the table if needed and compacting fragmented partitions."""
        to_compact = self._periods_in(MAX_FOLDERS_PER_PERIOD)
        if to_compact:
            df = self.read(to_compact).unionByName(df.select(*self.schema.names))
        self.rewrite(df, to_compact, progress)

    def rewrite(
        self,
        df: DataFrame,
        periods: Collection[int] | None = None,
        progress: int | None = None,
    ) -> None:
        """Overwrite the given partitions (default: the whole table) with ``df``."""
        retained_folders = [
            folder
            for folder in self._commit.folders
            if periods is not None and _parse_partition_value(folder) not in periods
        ]
        self._publish(retained_folders + self._write(df), progress)

    def overwrite_unless_empty(self, df: DataFrame) -> None:
        """Overwrite the table, keeping the existing data if ``df`` is empty."""
        self._publish(self._write(df) or self._commit.folders, None)

    def upsert(
        self, df: DataFrame, order: Sequence[str], progress: int | None = None
    ) -> set[int]:
        """Upsert whole rows, keeping the last existing or incoming row by ``order`` for each key.

        Returns the partitions that were rewritten.
        """
        merge_rule = MergeRule(self.keys, order)
        incoming = merge_rule(df.select(*self.schema.names))
        if self.is_empty:
            self.append(incoming, progress)
            return self._periods_in(1)
        with cached(incoming):
            periods = self.periods_of(incoming)
            self.rewrite(
                merge_rule(self.read(periods).unionByName(incoming)), periods, progress
            )
        return periods

    def _periods_in(self, min_folders: int) -> set[int]:
        folder_counts = Counter(map(_parse_partition_value, self._commit.folders))
        return {
            period for period, count in folder_counts.items() if count >= min_folders
        }

    def _period_column(self) -> Column:
        if not isinstance(self.period, str):
            return lit(0) if self.period is None else self.period
        month = year("date") * 100 + F.month("date")
        return month if self.period == "month" else month * 100 + dayofmonth("date")

    def _write(self, df: DataFrame) -> list[str]:
        folder = self._log.new_folder()
        # Rebalancing splits large partitions across tasks and writes one file per small partition.
        rebalance_cols = self.keys if self.period is None else ["period"]
        (
            df.to(self.schema)
            .withColumn("period", self._period_column())
            .hint("rebalance", *rebalance_cols)
            .sortWithinPartitions("period", *self.keys)
            .write.parquet(f"{self.path}/{folder}", partitionBy="period")
        )
        return self._log.find(f"{folder}/period=*")

    def _publish(self, folders: list[str], progress: int | None) -> None:
        is_unchanged = folders == self.folders and self.notes == self._commit.notes
        if not is_unchanged or progress not in (None, self.progress):
            self._commit = self._log.publish(
                self._commit, folders, progress, self.notes
            )


class MergeOnReadTable(StoredTable):
    """A table for frequent small updates, which are appended on write and merged on read.

    Write cost scales with the incoming data. A partition is compacted only once it has accumulated
    many folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: MergeRule,
        period: PartitionSpec,
    ):
        super().__init__(spark, path, schema, fold.keys, period)
        self.notes.setdefault("fold", fold._asdict())
        self._fold = fold

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        requested = self._periods_in(1) if periods is None else set(periods)
        to_merge = requested & self._periods_in(2)
        df = (
            super().read(requested - to_merge).union(self._fold(super().read(to_merge)))
        )
        return self._fold.standing(df)

    def append(self, df: DataFrame, progress: int | None = None) -> None:
        to_compact = self._periods_in(MAX_FOLDERS_PER_PERIOD)
        df = super().read(to_compact).unionByName(df.select(*self.schema.names))
        self.rewrite(self._fold(df), to_compact, progress)


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])
