"""Tests for tables maintained by incremental batch merges."""

import random
from datetime import datetime
from math import nan

import pytest
from pyspark import StorageLevel
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from forecourt.plans.incremental import CurrentListings, RunningTotals, monthly_batches
from forecourt.sinks.keyed_table import KeyedTable
from forecourt.sources.tables import read_table
from tests.builders import NOON, make_df, listing
from tests.comparison import assert_same_rows, get_physical_plan

SCHEMA = "key string, value int"


def with_read_counter(df, accumulator):
    """Return the same rows, incrementing the accumulator each time a row is read."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def test_keyed_table_upserts_and_deletes_match_dict_semantics(spark, tmp_path):
    rng, expected = random.Random(0), {}
    table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"], max_deltas=2)
    for batch_id in range(5):
        changes = [
            (key, rng.choice([None, batch_id]), rng.random() < 0.3)
            for key in rng.sample([None, *"abcd"], 3)
        ]
        table.upsert(
            str(batch_id), make_df(spark, changes, f"{SCHEMA}, is_deleted boolean")
        )
        expected |= {key: (value, is_deleted) for key, value, is_deleted in changes}
        assert_same_rows(
            table.read(),
            [
                (key, value)
                for key, (value, is_deleted) in expected.items()
                if not is_deleted
            ],
        )
    assert [commit.kind for commit in table.commits()] == [
        "full",
        "delta",
        "delta",
        "full",
        "delta",
    ]


def test_failed_write_preserves_last_commit(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace("first", make_df(spark, [("a", 1)], SCHEMA))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            "second",
            table.read().withColumn("value", raise_error("stopped").cast("int")),
        )
    assert not table.has_merged("second")
    assert_same_rows(table.read(), [("a", 1)])
    table.replace("second", make_df(spark, [("b", 2)], SCHEMA))
    assert_same_rows(table.read(), [("b", 2)])


def test_totals_resume_from_storage_and_skip_duplicate_batch(spark, tmp_path):
    batches = [("jan", [10, None]), ("feb", [30]), ("jan", [10, None])]
    merge_results = [
        RunningTotals(spark, str(tmp_path)).merge(
            batch_id, make_df(spark, [listing(price=p) for p in prices], "listings")
        )
        for batch_id, prices in batches
    ]
    assert merge_results == [True, True, False]
    assert_same_rows(
        RunningTotals(spark, str(tmp_path)).read(), [("Velora", "DE", 3, 2, 20.0, NOON)]
    )


def test_late_arriving_record_does_not_overwrite_newer_version(spark, tmp_path):
    current_listings = CurrentListings(spark, str(tmp_path))
    newer = listing(
        price=90,
        listing_id=7,
        listed_at=datetime(2024, 2, 1),
        uploaded_at=datetime(2024, 2, 2),
    )
    older = listing(price=100, listing_id=7, listed_at=NOON)
    for batch_id, rows in (
        ("a", [newer]),
        ("b", [older, listing(price=5)]),
        ("c", [older]),
    ):
        current_listings.merge(batch_id, make_df(spark, rows, "listings"))
    assert_same_rows(
        current_listings.read().select("listing_id", "price", "first_seen"),
        [(7, 90.0, NOON)],
    )
    assert_same_rows(
        spark.read.parquet(current_listings.set_aside_location).select(
            "batch", "price"
        ),
        [("b", 5.0)],
    )


def test_merge_reads_batch_and_stored_listings_once(
    spark, tmp_path, monkeypatch, no_broadcast
):
    current_listings = CurrentListings(spark, str(tmp_path))
    current_listings.merge(
        "a", make_df(spark, [listing(listing_id=n) for n in (1, 2)], "listings")
    )
    batch_rows_read = spark.sparkContext.accumulator(0)
    stored_rows_read = spark.sparkContext.accumulator(0)
    original_scan = KeyedTable._scan
    monkeypatch.setattr(
        KeyedTable,
        "_scan",
        lambda table, commits: with_read_counter(
            original_scan(table, commits), stored_rows_read
        ),
    )
    current_listings.merge(
        "b",
        with_read_counter(
            make_df(spark, [listing(listing_id=n) for n in (2, 3, None)], "listings"),
            batch_rows_read,
        ),
    )
    assert (batch_rows_read.value, stored_rows_read.value) == (3, 2)


def test_merge_handles_nulls_duplicates_and_empty_batches(spark, tmp_path):
    current_listings = CurrentListings(spark, str(tmp_path))
    null_id_rows = [listing(model="Van", remarks="as new")] * 2 + [
        listing(None, None, None)
    ]
    keyed_rows = [listing(None, None, None, listing_id=1), listing(listing_id=2)] * 2
    for batch_id, rows in (
        ("a", []),
        ("b", keyed_rows + null_id_rows),
        ("c", []),
        ("d", [listing("", None, nan, listing_id=2)]),
    ):
        assert current_listings.merge(batch_id, make_df(spark, rows, "listings"))
    assert_same_rows(
        current_listings.read(),
        [(1, 1, None, None, None, None, NOON), (2, 1, None, "", None, nan, NOON)],
    )
    assert_same_rows(
        spark.read.parquet(current_listings.set_aside_location).drop("batch"),
        make_df(spark, null_id_rows, "listings"),
    )


@pytest.mark.parametrize("level", [StorageLevel.NONE, StorageLevel.MEMORY_ONLY])
def test_merge_preserves_batch_storage_level(spark, tmp_path, level):
    batch_df = make_df(spark, [listing(listing_id=1)], "listings").persist(level)
    CurrentListings(spark, str(tmp_path)).merge("a", batch_df)
    assert batch_df.storageLevel == level
    batch_df.unpersist()


def test_monthly_batch_filters_are_pushed_down(spark, sample_dir):
    batches = dict(monthly_batches(read_table(spark, sample_dir, "listings")))
    assert list(batches) == ["2024-01", "2024-02", "2024-03"]
    assert "GreaterThanOrEqual(uploaded_at,2024-02-01" in get_physical_plan(
        batches["2024-02"]
    )
