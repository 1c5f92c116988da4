"""Helpers for comparing Spark results with DuckDB results."""

from __future__ import annotations

import csv
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from shelfscan.sources.schemas import TABLES


def run_sql(instance_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each table in the instance directory registered as a view."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(instance_dir, f"{name}.parquet")
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so that rounding errors do not affect the order."""
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> tuple:
        non_floats = [x for x, is_float in zip(row, float_mask) if not is_float]
        floats = [
            f"{x + 0.0:.6f}" if x is not None else ""
            for x, is_float in zip(row, float_mask)
            if is_float
        ]
        return repr(non_floats), floats

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and order match, and that the rows match in any order."""
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    actual_rows = _sorted_rows(actual.toArrow())
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def read_csv_lines(csv_dir: str | Path) -> list[list[str]]:
    """Parse a directory of part files with Python's `csv` module and return the header followed by the data rows."""
    parts = []
    for part in sorted(Path(csv_dir).glob("part-*")):
        with part.open(newline="", encoding="utf-8") as stream:
            parts.append(list(csv.reader(stream)))
    return parts[0][:1] + [line for part in parts for line in part[1:]]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) of a small DataFrame as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()), key=repr)
