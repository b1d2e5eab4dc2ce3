"""Helpers to read a data set as Python rows or DuckDB views and to compare results."""

import math
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from hingeline.sources.catalog import TABLES, read_table, table_path


class DataSet:
    def __init__(self, folder: Path):
        self.dir = str(folder)

    def rows(self, table_name: str) -> list[dict]:
        return pq.read_table(table_path(self.dir, table_name)).to_pylist()

    def frame(self, spark, table_name: str) -> DataFrame:
        return read_table(spark, self.dir, table_name)

    def sql(self, query: str) -> list[dict]:
        result = self._database.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]

    @cached_property
    def _database(self):
        connection = duckdb.connect()
        for table_name in TABLES:
            connection.read_parquet(table_path(self.dir, table_name)).create_view(
                table_name
            )
        return connection


def collect_as_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    rows = (df.select(*columns) if columns else df).collect()
    return sorted((tuple(row) for row in rows), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, with identical column names and column order."""
    actual, expected = (
        collect_as_dicts(r) if isinstance(r, DataFrame) else r
        for r in (actual, expected)
    )
    assert len(actual) == len(expected)
    sorted_rows = (
        sorted(rows, key=lambda r: _sort_key(r.values())) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows):
        assert list(actual_row) == list(expected_row)
        assert all(
            _is_close(actual_row[c], expected_row[c], tolerance) for c in actual_row
        ), (actual_row, expected_row)


def _sort_key(values) -> tuple:
    """Build a sort key with non-float values first, so rounding errors rarely affect the order."""
    non_floats = [str(value) for value in values if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.7e}" for value in values if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return bool(np.all(actual == expected))
