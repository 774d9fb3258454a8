"""Test column functions against Python's standard library using generated inputs."""

import csv
import io
import math
import re
from collections.abc import Callable
from decimal import Decimal
from urllib.parse import unquote_plus

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql.functions import col, lower, transform

from forecourt.functions.csv_text import split_fields, split_records, unquote
from forecourt.functions.local_prices import parse_local_price
from forecourt.functions.object_keys import decode_key, feed_of, is_csv_key
from forecourt.functions.text import clean_key, number_text
from tests.builders import cleaned, make_df

few_large_examples = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def evaluate(
    spark, column_fn: Callable[[Column], Column], values, data_type: str = "string"
) -> list:
    df = make_df(spark, enumerate(values), f"position int, value {data_type}")
    return [
        result
        for _, result in sorted(
            df.select("position", column_fn(col("value"))).collect()
        )
    ]


def parse_csv(body: Column) -> Column:
    return transform(
        split_records(body), lambda record: transform(split_fields(record), unquote)
    )


@few_large_examples
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=100, max_size=100
    )
)
@example(
    [
        2e23,
        1e23,
        2.0**-44,
        0.001,
        0.00099,
        9999999.5,
        1e7,
        -1.5e7,
        0.0,
        24000.0,
        2.82879384806159e17,
    ]
)
def test_number_text_uses_shortest_round_trip_digits(spark, values):
    for value, text in zip(values, evaluate(spark, number_text, values, "double")):
        assert Decimal(text) == Decimal(repr(value))
        is_fixed_notation = value == 0 or 0.001 <= abs(value) < 1e7
        assert re.fullmatch(
            r"-?\d+\.\d+" if is_fixed_notation else r"-?[1-9]\.\d+E-?[1-9]\d*", text
        )


def test_number_text_handles_infinity_and_null(spark):
    assert evaluate(spark, number_text, [math.inf, -math.inf, None], "double") == [
        "Infinity",
        "-Infinity",
        None,
    ]


KEY_PIECES = [
    "%",
    "+",
    "é",
    "a",
    "2",
    "%2B",
    "%25",
    "%C3",
    "%a9",
    "%E2",
    "%82",
    "%ED",
    "%A0",
    "%F0",
    "%9F",
    "%FF",
]


@few_large_examples
@given(
    st.lists(
        st.lists(st.sampled_from(KEY_PIECES)).map("".join), min_size=100, max_size=100
    )
)
@example(
    [
        "2024/cars+jan.csv",
        "a%2Bb.CSV",
        "100%.csv",
        "a%252E",
        "",
        "%ED%A0%80",
        "%F4%90%80%80",
        "%C0%AF",
        "%E0%80",
    ]
)
def test_decode_key_matches_unquote_plus(spark, keys):
    assert evaluate(spark, decode_key, keys) == [unquote_plus(key) for key in keys]


def test_detects_csv_extension_and_extracts_feed(spark):
    keys = ["a/b/c.CsV", ".csv", "/x.csv", "acsv", "a.csv\n", "a.csv ", "a.csv.gz"]
    assert evaluate(spark, is_csv_key, keys) == [True] * 3 + [False] * 4
    assert evaluate(spark, feed_of, keys[:3]) == ["a", "", ""]


@few_large_examples
@given(
    st.lists(
        st.lists(st.text('a,"\r\n \\é'), min_size=1, max_size=4),
        min_size=40,
        max_size=40,
    )
)
def test_csv_parser_round_trips_csv_writer_output(spark, records):
    bodies = []
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        for line_ending in ("\n", "\r\n"):
            buffer = io.StringIO()
            csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerows(
                records
            )
            bodies.append("\N{BYTE ORDER MARK}" + buffer.getvalue())
    assert evaluate(spark, parse_csv, bodies) == [records] * len(bodies)


def test_unmatched_quote_does_not_consume_following_records(spark):
    assert evaluate(spark, parse_csv, ['a,17" rims\nb,18" rims\n"open,c\nd']) == [
        [["a", '17" rims'], ["b", '18" rims'], ['"open', "c"], ["d"]]
    ]


def test_long_fields_are_not_truncated(spark):
    text = 'a"\n,' * 200_000
    assert evaluate(spark, parse_csv, ['x,"' + text.replace('"', '""') + '"']) == [
        [["x", text]]
    ]


def test_key_normalization_and_lowercasing_support_unicode(spark):
    keys = [
        "ｖelora",
        " a \t\r\n b ",
        "E\u0301",
        "straße",
        "\u00a0x",
        "a\u000bb",
        "İ",
        "ΟΔΟΣ",
        "  ",
    ]
    assert evaluate(spark, clean_key, [*keys, None]) == [*map(cleaned, keys), None]
    assert evaluate(spark, clean_key, [None]) == [None]
    assert evaluate(spark, lower, [*keys, None]) == [key.lower() for key in keys] + [
        None
    ]


def test_parses_local_price_formats(spark):
    expected = {
        "12500": 12500,
        "12,500": 12500,
        "12.500": 12500,
        "12500.50": 12500.5,
        "1.234,56": 1234.56,
        "1,234.56": 1234.56,
        "1.234.567": 1234567,
        "18 900": 18900,
        "18\u00a0900 €": 18900,
        "12'500.-": 12500,
        "$9999": 9999,
        "EUR 7,5": 7.5,
        "15k": 15000,
        "1.5K": 1500,
        "-1": -1,
        "0.125": 0.125,
    } | dict.fromkeys(["POA", "NaN", "n/a", "-", "call us", "1,2,3", "12 34", "", None])
    assert dict(zip(expected, evaluate(spark, parse_local_price, expected))) == expected
