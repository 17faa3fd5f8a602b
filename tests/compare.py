"""Helpers for comparing Spark results with DuckDB queries over the same data directory."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.tables import CSV_FILES, FACTS, PRODUCTS, RAW_RECORDS, STAGING, STORES

INPUT_TABLES = (CSV_FILES, RAW_RECORDS, STAGING, STORES, PRODUCTS, FACTS)
SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "hugeint": "bigint",
    "timestamp": "timestamp_ntz",
}


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(table.name)
        result = conn.sql(sql)
        types = (str(dtype).lower().replace(" ", "") for dtype in result.types)
        columns = [
            (name, SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(result.columns, types)
        ]
        return columns, result.fetchall()


def assert_matches_sql(
    result_df: DataFrame, data_dir: str, sql: str, **type_only_cols: str
) -> None:
    """Assert that schema and rows match the query's. `type_only_cols` are checked only by type."""
    assert type_only_cols.items() <= set(result_df.dtypes)
    columns, expected = run_sql(data_dir, sql)
    actual_df = result_df.drop(*type_only_cols)
    assert_same_rows(actual_df.collect(), expected)
    assert (
        actual_df.dtypes == columns
    ), f"types differ: {set(actual_df.dtypes) ^ set(columns)}"


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small tolerance for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_non_float_sort_key) for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _non_float_sort_key(row: tuple) -> list:
    return [(value is None, value) for value in row if not isinstance(value, float)]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted
