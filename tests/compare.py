"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

import math
import os

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from moodtape.expected import expected_sql
from moodtape.sinks.table import read_stored_table
from moodtape.sources.tables import SCHEMAS


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, nulls last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    return list(zip(*(column.to_pylist() for column in table.columns)))


def stored_rows(spark: SparkSession, path: str) -> list[tuple]:
    return rows(read_stored_table(spark, path))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect(
        config={"memory_limit": "2GB", "temp_directory": ""}
    ) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = f"{data_dir}/{table}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.read_parquet(files).create_view(table)
        return connection.sql(statement).to_arrow_table()


def query_expected_result(data_dir: str, name: str) -> pa.Table:
    return run_sql(data_dir, expected_sql(name))


def assert_results_equal(result: DataFrame | pa.Table, wanted: pa.Table) -> None:
    """Assert that columns, types and rows match, with a float tolerance for summation order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    assert _get_column_types(table) == _get_column_types(wanted)
    actual, expected = rows(table), rows(wanted)
    if actual != expected:
        extra = list(set(actual) - set(expected))
        missing = list(set(expected) - set(actual))
        assert len(actual) == len(
            expected
        ), f"extra rows: {extra[:3]}, lacking rows: {missing[:3]}"
        for actual_row, expected_row in zip(actual, expected):
            assert all(map(_cells_match, actual_row, expected_row)), (
                actual_row,
                expected_row,
            )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _cells_match(cell, wanted) -> bool:
    if isinstance(cell, float) and isinstance(wanted, float):
        return math.isclose(cell, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return cell == wanted
