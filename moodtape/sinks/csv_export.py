"""CSV exports with a header row, for tools that don't read Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, monotonically_increasing_id, row_number
from pyspark.sql.types import StructType

from moodtape.functions.formatting import plain_decimal
from moodtape.sinks.commits import CommitLog

_CSV_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class CsvExport:
    """A directory of CSV files that each new export replaces atomically on completion."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._log = CommitLog(spark, path)

    @property
    def folder(self) -> str:
        """The directory containing the current export's files."""
        folders = self._log.latest().folders
        if not folders:
            raise FileNotFoundError(f"nothing has been exported to {self._log.path}")
        return f"{self._log.path}/{folders[0]}"

    @property
    def source_version(self) -> int | None:
        """The source table version of the current export, if one was recorded."""
        return self._log.latest().progress

    def write(
        self, df: DataFrame, group_col: str, source_version: int | None = None
    ) -> None:
        """Export a table with one row per ``group_col`` and ``date``.

        Each group's rows are contiguous in one file and sorted by date. Doubles are written as
        plain decimals and nulls as empty fields.
        """
        base = self._log.latest()
        folder = self._log.new_folder()
        formatted_doubles = {
            name: plain_decimal(df[name])
            for name, dtype in df.dtypes
            if dtype == "double"
        }
        sorted_df = df.repartition(group_col).sortWithinPartitions(group_col, "date")
        sorted_df.withColumns(formatted_doubles).write.options(**_CSV_OPTIONS).csv(
            f"{self._log.path}/{folder}"
        )
        self._log.publish(base, [folder], source_version)

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the current export."""
        return (
            self.spark.read.schema(schema)
            .options(**_CSV_OPTIONS, mode="FAILFAST")
            .csv(self.folder)
        )

    def read_numbered(self, schema: StructType | str, group_col: str) -> DataFrame:
        """Read the export with ``line_no``, the row number within each group in file order."""
        file_order_window = Window.partitionBy(group_col).orderBy(
            "block_start", "place_in_block"
        )
        return (
            self.read(schema)
            .withColumn("block_start", col("_metadata.file_block_start"))
            .withColumn("place_in_block", monotonically_increasing_id())
            .withColumn("line_no", row_number().over(file_order_window))
            .drop("block_start", "place_in_block")
        )
