"""Test price change detection for regular listings and for skewed listing IDs (hot keys)."""

import re
from datetime import timedelta
from math import inf, nan

import pytest
from pyspark.sql.functions import spark_partition_id

from forecourt.operators import joins
from forecourt.operators.adverts import find_price_changes
from forecourt.session import session_settings
from forecourt.sources.tables import read_table
from tests.builders import NOON, make_df, listing
from tests.comparison import assert_same_rows, get_physical_plan

LATER = NOON + timedelta(days=1)


def test_unskewed_listings_are_shuffled_and_sorted_once(spark, sample_dir):
    plan = get_physical_plan(
        find_price_changes(read_table(spark, sample_dir, "listings"))
    )
    assert re.findall(r"\(\d+\) (\w*Exchange|Sort\w*)", plan) == ["Exchange", "Sort"]


@pytest.mark.parametrize("rows_per_task", [1, 10, joins.ROWS_PER_TASK])
def test_handles_nulls_and_duplicates_at_any_hot_key_threshold(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", rows_per_task)
    observations = [
        (1, 9, NOON, [120, 100, 100]),
        (1, 2, LATER, [None, nan, inf, 0, -1]),
        (1, 3, LATER, [95, 90]),
    ]
    observations += [
        (1, 4, LATER, [90]),
        (1, 5, LATER, [100]),
        (2, 9, None, [7]),
        (2, None, LATER, [8]),
    ]
    observations += [(None, 9, NOON, [1]), (None, 3, LATER, [2]), (3, 9, NOON, [5, 6])]
    rows = [
        listing(
            price=price,
            listing_id=listing_id,
            upload_id=upload_id,
            uploaded_at=uploaded_at,
        )
        for listing_id, upload_id, uploaded_at, prices in observations
        for price in prices
    ]
    expected = [
        (1, 1, 3, LATER, 90, 100, 100),
        (1, 2, 5, LATER, 100, 90, 100),
        (2, 1, None, LATER, 8, 7, 7),
    ]
    assert (
        sorted(find_price_changes(make_df(spark, rows * 2, "listings")).collect())
        == expected
    )


def test_hot_placeholder_id_is_spread_across_partitions(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    rows = [
        listing(price=n + 1, listing_id=0, uploaded_at=NOON + timedelta(minutes=n))
        for n in range(3001)
    ]
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        changes = find_price_changes(make_df(spark, rows, "listings"))
        partition_sizes = [
            size for _, size in changes.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 3000
    assert max(partition_sizes) < 1000


def test_empty_input_returns_no_changes(spark):
    assert_same_rows(find_price_changes(make_df(spark, [], "listings")), [])
