"""Rendering and editing CSV files held one per row. Each file is edited using its own header."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lit,
    map_from_arrays,
    map_keys,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from moodtape.functions.dates import parse_date
from moodtape.functions.evaluation import pushdown_barrier
from moodtape.functions.formatting import plain_decimal
from moodtape.functions.text import trim
from moodtape.sources.csv_text import find_column_index, parse_header, split_lines

# Maps a file's header to its new columns: an array of ``name`` and ``index`` in the old header.
Migration = Callable[[Column], Column]

_AFTER_ALL_LINES = 2**31 - 1


def unchanged(header: Column) -> Column:
    """Keep every column as is (the identity migration)."""
    return transform(header, lambda name, index: _column_struct(name, index))


def drop_columns(*names: str) -> Migration:
    """Build a migration that drops the named columns if present, preserving the order of the rest."""
    return lambda header: F.filter(
        unchanged(header), lambda column: ~column["name"].isin(*names)
    )


def rename_and_reorder(renames: Mapping[str, str], order: Sequence[str]) -> Migration:
    """Build a migration that applies ``renames`` and selects the columns in ``order`` that exist.

    A renamed column replaces any column with its new name. Files with nothing to rename are unchanged.
    """

    def migrate(header: Column) -> Column:
        def find_source_index(name: str) -> Column:
            candidates = [old for old, new in renames.items() if new == name] + [name]
            return coalesce(
                *(find_column_index(header, candidate) for candidate in candidates)
            )

        target_cols = array(
            *(_column_struct(lit(name), find_source_index(name)) for name in order)
        )
        existing_cols = F.filter(
            target_cols, lambda column: column["index"].isNotNull()
        )
        has_old_name = arrays_overlap(header, lit(list(renames)))
        return when(has_old_name, existing_cols).otherwise(unchanged(header))

    return migrate


def migrate_files(files: DataFrame, migration: Migration) -> DataFrame:
    """Apply a schema migration and return only the changed files, with their new ``file_text``.

    Cell text is never reformatted, and no line is dropped or merged.
    """
    text = col("file_text")
    header = col("header")
    columns = col("columns")

    def migrate_line(line: Column, line_no: Column) -> Column:
        new_header = _join_cells(columns["name"])
        return when(line_no == 0, new_header).otherwise(
            select_cells(line, columns["index"])
        )

    lines = transform(split_lines(text), migrate_line)
    return (
        files.withColumn("header", parse_header(text))
        .withColumn("columns", migration(header))
        .filter(columns != unchanged(header))
        .withColumn("file_text", _join_lines(lines))
        .drop("header", "columns")
    )


def upsert_csv_files(files: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each board's row into its CSV and return only the changed files, with their new text.

    ``updates`` has at most one row per ``board_id``, with a ``date`` and typed values. That row
    replaces the whole line for its date. Columns are matched by name, new ones are appended, and
    columns missing from either side are left empty. The output keeps the last line for each valid
    date, sorted by date. Files with no existing line that has a valid date are skipped.
    """
    cells = _format_cells(updates)
    cells_by_name = map_from_arrays(lit(list(cells)), array(*cells.values()))
    targets = files.join(
        updates.select("board_id", "date", cells_by_name.alias("cells")), "board_id"
    )

    text = col("file_text")
    header = col("header")
    names = col("names")
    layout = pushdown_barrier(
        date_index=find_column_index(header, "date"),
        indexes=transform(names, lambda name: find_column_index(header, name)),
    )

    def build_entry(date: Column, line_no: Column, line: Column) -> Column:
        return struct(date.alias("date"), line_no.alias("line_no"), line.alias("line"))

    def parse_existing_line(line: Column, line_no: Column) -> Column:
        date = parse_date(get(split(line, ","), col("date_index")))
        return build_entry(date, line_no, select_cells(line, col("indexes")))

    new_line = _join_cells(transform(names, lambda name: try_element_at("cells", name)))
    new_entry = build_entry(col("date"), lit(_AFTER_ALL_LINES), new_line)
    entries = array_append(transform(split_lines(text), parse_existing_line), new_entry)

    dated_entries = col("dated")
    latest_per_date = F.filter(
        dated_entries,
        lambda entry, index: ~entry["date"].eqNullSafe(
            get(dated_entries, index + 1)["date"]
        ),
    )
    new_text = _join_lines(array_prepend(latest_per_date["line"], _join_cells(names)))
    return (
        targets.withColumn("header", parse_header(text))
        .withColumn("names", array_union(header, map_keys("cells")))
        .select("*", layout)
        .withColumn(
            "dated",
            sort_array(F.filter(entries, lambda entry: entry["date"].isNotNull())),
        )
        .select("*", pushdown_barrier(new_text=when(size(dated_entries) > 1, new_text)))
        .filter(col("new_text") != text)
        .withColumn("file_text", col("new_text"))
        .select(*files.columns)
    )


def render_csv_files(df: DataFrame) -> DataFrame:
    """Render each board's typed rows, one per date, as CSV ``file_text`` sorted by date."""
    cells = _format_cells(df)
    line = _join_cells(array(*cells.values())).alias("line")
    lines = sort_array(collect_list(struct("date", line)))["line"]
    text = _join_lines(array_prepend(lines, ",".join(cells)))
    return df.groupBy("board_id").agg(text.alias("file_text"))


def select_cells(line: Column, indexes: Column) -> Column:
    """Build a CSV line from the trimmed cells of ``line`` at ``indexes``; missing cells are empty."""
    cells = split(line, ",")
    return _join_cells(transform(indexes, lambda index: trim(get(cells, index))))


def _join_cells(cells: Column) -> Column:
    return array_join(cells, ",", null_replacement="")


def _join_lines(lines: Column) -> Column:
    return concat(array_join(lines, "\n"), lit("\n"))


def _format_cells(df: DataFrame) -> dict[str, Column]:
    return {
        name: (
            plain_decimal(col(name)) if dtype == "double" else col(name).cast("string")
        )
        for name, dtype in df.drop("board_id").dtypes
    }


def _column_struct(name: Column, index: Column) -> Column:
    return struct(name.alias("name"), index.alias("index"))
