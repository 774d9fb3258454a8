"""Assertion helpers that compare results regardless of row order."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a tolerance, and NaN equals NaN."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for got, wanted in zip(actual_rows, expected_rows):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names and rows match DuckDB's result for ``sql`` on the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        cursor = connection.execute(sql)
        assert actual.columns == [column[0] for column in cursor.description]
        assert_same_rows(actual, cursor.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point error cannot change the order."""
    rows = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]

    def sort_key(row: tuple) -> tuple:
        exact_keys = ["" if isinstance(value, float) else repr(value) for value in row]
        float_keys = [
            (math.isnan(value), 0.0 if math.isnan(value) else float(f"{value:.9g}"))
            for value in row
            if isinstance(value, float)
        ]
        return exact_keys, float_keys

    return sorted(rows, key=sort_key)
