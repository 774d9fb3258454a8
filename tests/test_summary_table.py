"""Tests for summary table writes: which partitions each operation modifies and which it preserves."""

import math
from dataclasses import replace
from datetime import datetime

import pytest

from forecourt.plans.maintenance import archive_weekly_bars, backfill, repair_duplicates
from forecourt.sinks.summary import SummaryTable
from tests.builders import list_parquet_files, day, make_df, listing, make_price_series
from tests.comparison import assert_same_rows, get_physical_plan

AVERAGES_SCHEMA = "make string, country string, avg_price double"


@pytest.fixture
def summary(spark, config) -> SummaryTable:
    table = SummaryTable(spark, config)
    assert table.initialize(
        make_df(spark, make_price_series([10, 20, None, 40]), "price_summary")
    )
    return table


def list_files_for_days(summary: SummaryTable, *days: int) -> set[str]:
    return {
        file
        for file in list_parquet_files(summary.location)
        if any(str(day(n)) in file for n in days)
    }


def test_initialize_is_noop_when_table_exists(spark, config, summary):
    assert not SummaryTable(spark, config).initialize(
        make_df(spark, make_price_series([99]), "price_summary")
    )
    assert_same_rows(
        spark.table(config.summary_name), make_price_series([10, 20, None, 40])
    )


def test_append_preserves_existing_rows_and_files(spark, summary):
    files_before = list_parquet_files(summary.location)
    summary.append(make_df(spark, make_price_series([11]), "price_summary"))
    assert files_before < list_parquet_files(summary.location)
    assert_same_rows(
        summary.snapshot(day(1)), make_price_series([10]) + make_price_series([11])
    )


def test_overwrite_replaces_or_clears_only_target_partition(spark, summary):
    untouched_files = list_files_for_days(summary, 1)
    replaced_files = list_files_for_days(summary, 2, 4)
    summary.overwrite(make_df(spark, [("Kia", "KR", 5)], AVERAGES_SCHEMA), day(4))
    summary.overwrite(make_df(spark, [], AVERAGES_SCHEMA), day(2))
    summary.overwrite(make_df(spark, [], AVERAGES_SCHEMA), day(3))
    assert_same_rows(
        summary.read(), make_price_series([10]) + [("Kia", "KR", 5.0, day(4))]
    )
    assert list_files_for_days(
        summary, 1
    ) == untouched_files and not replaced_files & list_parquet_files(summary.location)
    assert summary.previous_date(day(4)) == day(1)


def test_snapshot_scans_only_requested_partition(summary):
    assert "ingest_date=2024-01-02]" in get_physical_plan(summary.snapshot(day(2)))


def test_rejects_table_registered_at_different_location(
    spark, config, summary, tmp_path
):
    with pytest.raises(ValueError, match="is registered at"):
        SummaryTable(spark, replace(config, summary_path=str(tmp_path / "elsewhere")))


def test_backfill_adds_only_missing_dates_and_is_idempotent(spark, summary):
    rows = [listing(price=n, uploaded_at=datetime(2024, 1, n)) for n in (1, 3, 4)] + [
        listing("Kia")
    ]
    files_before = list_parquet_files(summary.location)
    assert backfill(summary, make_df(spark, rows, "listings")) == [day(3)]
    assert_same_rows(
        summary.snapshot(day(3)),
        [("Velora", "DE", 2.0, day(3)), ("Kia", "DE", 100.0, day(3))],
    )
    assert list_files_for_days(summary, 1, 2, 4) == files_before
    assert backfill(summary, make_df(spark, rows, "listings")) == []


def test_repair_rewrites_only_partitions_with_duplicates(spark, summary):
    extra_rows = [
        ("Velora", "DE", math.nan, day(2)),
        (None, None, None, day(2)),
        (None, None, None, day(2)),
    ]
    summary.append(
        make_df(
            spark,
            extra_rows + make_price_series([None, 7], make="Kia"),
            "price_summary",
        )
    )
    untouched_files = list_files_for_days(summary, 1, 4)
    assert repair_duplicates(summary).count() == 2
    assert_same_rows(
        summary.snapshot(day(2)),
        [
            extra_rows[1],
            *make_price_series([None, 20]),
            *make_price_series([None, 7], make="Kia"),
        ],
    )
    assert list_files_for_days(summary, 1, 4) == untouched_files
    assert repair_duplicates(summary).isEmpty()


def test_repair_raises_when_post_write_validation_fails(spark, summary, monkeypatch):
    summary.append(make_df(spark, make_price_series([10]), "price_summary"))
    monkeypatch.setattr(summary, "replace_dates", lambda snapshots: None)
    with pytest.raises(RuntimeError, match="missing or stored twice"):
        repair_duplicates(summary)


def test_weekly_archive_retains_bars_after_daily_rows_are_removed(spark, tmp_path):
    archive_weekly_bars(
        make_df(
            spark, make_price_series([3, 9, 1, None, None, None, 4]), "price_summary"
        ),
        str(tmp_path),
    )
    bars_df = archive_weekly_bars(
        make_df(spark, make_price_series([None] * 7 + [5]), "price_summary"),
        str(tmp_path),
    )
    assert_same_rows(
        bars_df.drop("make", "country"),
        [(day(1), 3.0, 9.0, 1.0, 4.0, 4), (day(8), 5.0, 5.0, 5.0, 5.0, 1)],
    )
