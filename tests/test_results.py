"""Test ad hoc SQL statements and result exports."""

import csv
import math
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from forecourt.plans.adhoc import run_statement
from forecourt.sinks.results import export_result, read_result
from forecourt.sinks.summary import SummaryTable
from tests.builders import day, make_df, make_price_series
from tests.comparison import assert_same_rows

# Synthetic strings that CSV readers and writers tend to alter.
TEXTS = [
    None,
    "",
    " ",
    " a\t",
    '"',
    '""',
    '\\"',
    "\\",
    ",",
    "\r",
    "\n",
    "a\r\nb",
    "#x",
    "null",
    "\\N",
    "\ufeffa",
    "a\0b",
    "\0",
]
PRICES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.1 + 0.2,
    5e-324,
    1.7976931348623157e308,
    -0.0,
]


def test_export_round_trip_preserves_all_values(spark, tmp_path):
    timestamp = datetime(2024, 3, 31, 2, 30, 0, 1)
    rows = [
        (text, price, timestamp, text)
        for text in [*TEXTS, "é𝒱\n" * 50_000]
        for price in PRICES
    ] + [(None,) * 4]
    result = make_df(
        spark, rows, "first string, price double, at timestamp_ntz, last string"
    )
    actual = read_result(
        spark, export_result(result, str(tmp_path), "all"), result.schema
    ).collect()
    assert sorted(repr(tuple(row)) for row in actual) == sorted(map(repr, rows))


def test_single_column_export_preserves_nulls(spark, tmp_path):
    for ddl, rows in (
        ("make string", [(None,), ("",), ("a",)]),
        ("price double", [(None,), (1.0,)]),
    ):
        result = make_df(spark, rows, ddl)
        assert_same_rows(
            read_result(
                spark, export_result(result, str(tmp_path), "one"), result.schema
            ),
            rows,
        )


def test_reexport_overwrites_only_named_result(spark, tmp_path):
    for name, make in (("a", "old"), ("b", "other"), ("a", 'new, "x"')):
        export_result(
            make_df(spark, [(make, 1)], "make string, n int").coalesce(1),
            str(tmp_path),
            name,
        )
    exported = {
        file.parent.name: list(csv.reader(file.read_text().splitlines()))
        for file in Path(tmp_path).glob("*/*.csv")
    }
    assert exported == {
        "a": [["make", "n"], ['new, "x"', "1"]],
        "b": [["make", "n"], ["other", "1"]],
    }


@pytest.mark.parametrize("name", ["", ".", "..", "a/b", "_hidden"])
def test_export_rejects_unsafe_result_names(spark, tmp_path, name):
    with pytest.raises(ValueError):
        export_result(spark.range(1), str(tmp_path), name)


def test_statements_run_in_job_database(spark, config):
    SummaryTable(spark, config).append(
        make_df(spark, make_price_series([1, 2]), "price_summary")
    )
    statement = (
        "SELECT make, avg_price FROM summary WHERE ingest_date = :day AND make <> :make"
    )
    result = run_statement(
        spark, config, statement, "day", {"day": day(2), "make": "' OR true --"}
    )
    assert_same_rows(result, [("Velora", 2.0)])
    with pytest.raises(AnalysisException, match="no_such_column"):
        run_statement(spark, config, "SELECT no_such_column FROM summary", "bad")
    assert spark.catalog.currentDatabase() == "default"


def test_statements_support_ddl_duplicate_columns_and_nested_types(spark, config):
    SummaryTable(spark, config)
    assert not run_statement(
        spark, config, "CREATE VIEW dear AS SELECT * FROM summary", "ddl"
    ).columns
    result = run_statement(
        spark,
        config,
        "SELECT 1 AS n, 2 AS n, array(1, 2), NULL, named_struct('a', 'b')",
        "nested",
    )
    assert_same_rows(result, [(1, 2, "[1,2]", None, '{"a":"b"}')])
