"""Test time-series rules with worked examples covering edge cases and non-default settings."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit, make_date, pmod, xxhash64

from forecourt.models.depreciation import fit_depreciation
from forecourt.operators import alert_rules, write_log
from forecourt.operators.adverts import find_price_changes
from forecourt.operators.backtest import replay_alerts, sweep_thresholds
from forecourt.operators.explanations import (
    monthly_shift_tests,
    decompose_price_and_mix,
)
from forecourt.operators.markets import chained_country_index, rank_price_changes
from forecourt.operators.series import detect_group_churn, validity_intervals
from tests.builders import NOON, day, make_df, listing, make_price_series
from tests.comparison import assert_same_rows, get_physical_plan

FEBRUARY = datetime(2024, 2, 1)


def make_summary_df(spark, *series: list[tuple]):
    return make_df(spark, sum(series, []), "price_summary")


def test_suppressed_alerts_do_not_extend_cooldown(spark):
    alerts = alert_rules.apply_alert_cooldown(
        make_summary_df(spark, make_price_series([100, 200] * 4)), quiet_days=3
    )
    assert_same_rows(
        alerts.select("ingest_date", "n_suppressed"),
        [(day(2), 2), (day(5), 2), (day(8), 0)],
    )


def test_classifies_alerts_as_reverted_held_or_open(spark):
    outcomes = alert_rules.classify_alert_outcomes(
        make_summary_df(spark, make_price_series([100, 150, 102, 102, 102, 50])),
        within_days=2,
    )
    assert_same_rows(
        outcomes.select("ingest_date", "reverted_on", "outcome"),
        [(day(2), day(3), "reverted"), (day(3), None, "held"), (day(6), None, "open")],
    )


def test_slow_drift_excludes_windows_with_daily_alert(spark):
    summary = make_summary_df(
        spark,
        make_price_series([100, 104, 108, 112], "Creeping"),
        make_price_series([100, 100, 112, 112], "Jumping"),
    )
    assert_same_rows(
        alert_rules.detect_slow_drifts(summary, span_days=3),
        [(day(4), "Creeping", "DE", day(1), 100.0, 112.0)],
    )


def test_duplicate_rows_alert_for_every_joined_pair(spark):
    summary = make_summary_df(
        spark, make_price_series([100, 120]) * 3, make_price_series([None, 103])
    )
    assert replay_alerts(summary).count() == 9
    assert_same_rows(
        sweep_thresholds(summary, [25, 3, 20]),
        [(3, 12, 1, 1, 12), (20, 9, 1, 1, 9), (25, 0, 0, 0, 0)],
    )


def test_interval_ends_on_missing_price_but_not_on_missing_snapshot(spark):
    summary = make_summary_df(
        spark,
        make_price_series([5, None, 5, None, 5]),
        make_price_series([None, None, None, 1], "Other"),
    )
    intervals = validity_intervals(summary).filter("make = 'Velora'")
    assert_same_rows(
        intervals.drop("make", "country"),
        [(day(1), day(4), 5.0, 2), (day(5), None, 5.0, 1)],
    )
    churn = detect_group_churn(summary).filter("make = 'Velora'")
    assert_same_rows(
        churn.drop("make", "country"),
        [(day(4), "vanished", day(3)), (day(5), "returned", day(3))],
    )


def test_new_expensive_make_does_not_change_price_index(spark):
    index = chained_country_index(
        make_summary_df(
            spark,
            make_price_series([100, 100, 400]),
            make_price_series([None, 9000, 9000], "Dear"),
        )
    )
    assert_same_rows(
        index.select("ingest_date", "price_index"),
        [(day(1), 100.0), (day(2), 100.0), (day(3), 200.0)],
    )


def test_price_change_ranking_applies_partial_top_n(spark):
    assert "Partial" in get_physical_plan(
        rank_price_changes(make_summary_df(spark, make_price_series([1, 2])))
    )


def test_shift_to_expensive_models_is_attributed_to_mix_not_price(spark):
    rows = [listing(price=100, model="Van"), listing(price=300, model="GT")]
    rows += [row | {"uploaded_at": FEBRUARY} for row in [*rows, rows[1], rows[1]]]
    assert_same_rows(
        decompose_price_and_mix(make_df(spark, rows, "listings")).select(
            "price_ratio", "mix_ratio"
        ),
        [(1, 1.25)],
    )


def test_constant_values_have_zero_variance_across_partitions(spark):
    make = pmod(xxhash64("id"), lit(40))
    listings = spark.range(20_000, numPartitions=8).select(
        make.cast("string").alias("make"),
        lit("DE").alias("country"),
        (make * 1000.1 + 999.9).alias("price"),
        (make * 1111 + 7).alias("mileage_km"),
        (col("id") % 7 + 2010).alias("model_year"),
        make_date(lit(2024), (col("id") % 2 + 1).cast("int"), lit(1)).alias(
            "uploaded_at"
        ),
    )
    assert (
        monthly_shift_tests(listings).count(),
        fit_depreciation(listings, 2024).count(),
    ) == (0, 0)


def test_depreciation_recovers_known_factors(spark):
    rows = [
        listing(
            price=30_000 * 0.9**age * 0.98**distance,
            model_year=2030 - age,
            mileage_km=distance * 10_000,
        )
        for age in range(6)
        for distance in range(age, age + 5)
    ]
    assert fit_depreciation(make_df(spark, rows, "listings"), 2030).first()[
        1:
    ] == pytest.approx((30, 30_000, 0.9, 0.98))


def test_price_changes_are_numbered_across_hours(spark):
    observations = [(0, 100), (10, 90), (20, 95), (70, 95), (80, 80), (500, 70)]
    rows = [
        listing(price=price, listing_id=1, uploaded_at=NOON + timedelta(minutes=offset))
        for offset, price in observations
    ]
    changes = find_price_changes(make_df(spark, rows, "listings")).select(
        "change_no", "prev_price", "price"
    )
    assert_same_rows(
        changes, [(1, 100.0, 90.0), (2, 90.0, 95.0), (3, 95.0, 80.0), (4, 80.0, 70.0)]
    )


def test_late_write_merges_adjacent_bursts(spark):
    def make_partial_bursts(*seconds: int):
        writes = [
            (n, "main", "feed/a.csv", 1, NOON + timedelta(seconds=n)) for n in seconds
        ]
        return write_log.aggregate_partial_bursts(
            make_df(spark, writes, "uploads"), gap_seconds=10
        )

    bursts = write_log.merge_bursts(make_partial_bursts(0, 20, 31), gap_seconds=10)
    assert bursts.count() == 3
    merged = write_log.merge_bursts(
        bursts.unionByName(make_partial_bursts(10)), gap_seconds=10
    )
    assert_same_rows(
        merged.select("first_at", "n_files"),
        [(NOON, 3), (NOON + timedelta(seconds=31), 1)],
    )
