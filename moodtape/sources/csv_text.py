"""Parse a table of loosely structured CSV files, each with its own header.

Spark's CSV reader applies one schema to all files by position, which misaligns columns when their
order differs between files. Here each row holds a ``file_text`` and columns are resolved by name:

* lines end at LF and blank lines are skipped; the first line is the header;
* lines are split on every comma, with no quote handling, and names and cells are trimmed;
* missing and empty cells are null, and cells beyond the header are ignored;
* if a column name is duplicated, the last occurrence is used.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_position,
    col,
    collect_set,
    element_at,
    explode,
    get,
    inline_outer,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from moodtape.functions.dates import parse_date
from moodtape.functions.evaluation import pushdown_barrier
from moodtape.functions.text import trim

DATA_FOLDER = "data"
BACKUP_FOLDER = "backup"
SITE_FOLDER = "site"

FILE_KEY = ["board_id", "folder", "file_name"]

_LINE_PATTERN = r"[^ \t\r\n][^\n]*+"


def read_csv_tree(spark: SparkSession, root: str) -> DataFrame:
    """Load files matching ``<root>/<board_id>/<folder>/<name>.csv`` into a ``csv_files`` table."""
    path_parts = split("path", "/")
    raw_files = spark.read.format("binaryFile").load(f"{root}/*/*/*.csv")
    files = raw_files.select(
        element_at(path_parts, -3).try_cast("bigint").alias("board_id"),
        element_at(path_parts, -2).alias("folder"),
        element_at(path_parts, -1).alias("file_name"),
        regexp_replace(col("content").cast("string"), r"\A\uFEFF", "").alias(
            "file_text"
        ),
    )
    return with_file_ids(files.filter("board_id IS NOT NULL"))


def with_file_ids(files: DataFrame) -> DataFrame:
    """Add a deterministic ``file_id``, hashed from each file's path, to a ``csv_files`` table."""
    return files.select(xxhash64(*FILE_KEY).alias("file_id"), *FILE_KEY, "file_text")


def filter_files_by_name(
    files: DataFrame, folder: str, file_names: Collection[str]
) -> DataFrame:
    """Return the files in ``folder`` whose name is in ``file_names``."""
    return files.filter((col("folder") == folder) & col("file_name").isin(*file_names))


def find_missing_files(
    files: DataFrame, folder: str, file_names: Collection[str]
) -> DataFrame:
    """Return ``board_id``, ``folder`` and ``file_name`` for each expected file a board lacks."""
    is_expected = (col("folder") == folder) & col("file_name").isin(*file_names)
    present_names = collect_set(when(is_expected, col("file_name")))
    return (
        files.groupBy("board_id")
        .agg(array_except(lit(list(file_names)), present_names).alias("absent"))
        .select(
            "board_id",
            lit(folder).alias("folder"),
            explode("absent").alias("file_name"),
        )
    )


def split_lines(text: Column) -> Column:
    """Split a file into its non-blank lines, including the header."""
    return regexp_extract_all(text, lit(_LINE_PATTERN), 0)


def parse_header(text: Column) -> Column:
    """Return a file's trimmed column names, including duplicates."""
    return transform(split(regexp_extract(text, _LINE_PATTERN, 0), ","), trim)


def find_column_index(header: Column, name: Column | str) -> Column:
    """Return the zero-based index of the last column called ``name``, or null if there is none."""
    reverse_position = array_position(reverse(header), name)
    return when(reverse_position > 0, size(header) - reverse_position).cast("int")


def get_cell(cells: Column, index: Column) -> Column:
    """Return the trimmed cell at ``index``, or null if it is empty or missing."""
    return nullif(trim(get(cells, index)), lit(""))


def read_columns(
    files: DataFrame, columns: Mapping[str, Column | str], typed_dates: bool = True
) -> DataFrame:
    """Return one row per data line that has a date, with the selected columns as strings.

    ``columns`` maps each output column to a header name, which may be an expression over the
    file's row. Other input columns are passed through, and ``line_no`` numbers all data lines from
    1. With ``typed_dates``, a line needs a valid ``date``; otherwise, a non-empty ``date_text``.
    """
    header = col("header")
    indexes = array(*(find_column_index(header, name) for name in columns.values()))
    output_cols = {
        output_name: get_cell(col("cells"), col("layout")[position])
        for position, output_name in enumerate(columns)
    }
    return (
        _parse_dated_lines(files, indexes, typed_dates)
        .withColumns(output_cols)
        .drop("cells", "layout")
    )


def read_cells(
    files: DataFrame, column_names: Column | None = None, typed_dates: bool = True
) -> DataFrame:
    """Like :func:`read_columns`, but unpivoted to one row per line and distinct column.

    Adds a zero-based ``column_no``, ``column_name`` and ``cell``. If ``column_names`` is given,
    only those columns are included.
    """
    header = col("header")
    columns = transform(
        array_intersect(header, header if column_names is None else column_names),
        lambda name: struct(
            find_column_index(header, name).alias("column_no"),
            name.alias("column_name"),
        ),
    )
    return (
        _parse_dated_lines(files, columns, typed_dates)
        .select("*", inline_outer("layout"))
        .filter("column_no IS NOT NULL")
        .withColumn("cell", get_cell(col("cells"), col("column_no")))
        .drop("cells", "layout")
    )


def _parse_dated_lines(
    files: DataFrame, layout: Column, typed_dates: bool
) -> DataFrame:
    """Split each dated line into ``cells``. ``layout`` is evaluated on ``header`` once per file."""
    text = col("file_text")
    date_text = get_cell(col("cells"), col("date_index"))
    date_col, date_expr = (
        ("date", parse_date(date_text)) if typed_dates else ("date_text", date_text)
    )
    return (
        files.withColumn("header", parse_header(text))
        .withColumns(
            {"layout": layout, "date_index": find_column_index(col("header"), "date")}
        )
        .select("*", posexplode(split_lines(text)).alias("line_no", "line"))
        .filter("line_no > 0")
        .withColumn("cells", split("line", ","))
        .select("*", pushdown_barrier(**{date_col: date_expr}))
        .filter(col(date_col).isNotNull())
        .drop("file_text", "header", "date_index", "line")
    )
