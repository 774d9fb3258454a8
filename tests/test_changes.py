"""Tests for snapshot aggregation, alert thresholds and digest formatting."""

import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit, when

from forecourt.functions.prices import alert_cutoff
from forecourt.operators.alerts import build_alert_digests
from forecourt.operators.changes import (
    compare_dates,
    is_significant,
    find_movers_since,
    filter_significant_changes,
)
from forecourt.operators.snapshots import average_by, previous_date
from forecourt.session import session_settings
from forecourt.sources.tables import read_table
from tests.builders import day, make_df, listing, make_price_series
from tests.comparison import assert_same_rows, get_physical_plan

ABSENT = object()

# make, country, previous price, current price, expected change
CASES = [
    ("Toyota", "JP", 20000, 22000, 10.0),
    ("Ford", "US", 30000, 24000, -20.0),
    ("Mini", "GB", 100000, 109996, 10.0),
    ("Kia", "KR", 20000, 21998, 9.99),
    ("Audi", "DE", 40000, 40000, 0.0),
    ("Lada", "RU", 0, 5000, None),
    ("Tesla", "US", ABSENT, 60000, None),
    ("Saab", "SE", 25000, ABSENT, None),
    ("Fiat", "IT", 15000, None, None),
    (None, "AU", 10000, ABSENT, None),
    (None, "AU", ABSENT, 20000, None),
    ("Opel", "DE", -100, -50, -50.0),
    ("Seat", "ES", 100, math.nan, math.nan),
]


@pytest.fixture
def changes(spark):
    rows = [
        (make, country, price, ingest_date)
        for make, country, previous_price, current_price, _ in CASES
        for price, ingest_date in ((previous_price, day(1)), (current_price, day(5)))
        if price is not ABSENT
    ]
    return compare_dates(make_df(spark, rows, "price_summary"), day(5), day(1))


def test_average_by_does_not_clean_input(spark):
    rows = [listing(price=p) for p in (10, 10, -2, None)] + [
        listing("velora"),
        listing(None, price=None),
    ]
    rows += [listing("Kia", price=p) for p in (1, math.nan)]
    assert_same_rows(
        average_by(make_df(spark, rows, "listings")),
        [
            ("Velora", "DE", 6.0),
            ("velora", "DE", 100.0),
            (None, "DE", None),
            ("Kia", "DE", math.nan),
        ],
    )


def test_comparison_keeps_added_removed_and_null_key_groups(changes):
    assert_same_rows(
        changes.select("make", "country", "pct_change"),
        [(*case[:2], case[4]) for case in CASES],
    )


def test_digest_lists_significant_changes_in_order(changes):
    digest = build_alert_digests(
        filter_significant_changes(changes).withColumn("run_date", lit(day(5)))
    ).first()
    assert digest.subject == "[Price Trend] 2024-01-05 change ≥ 10.0% (4 affected)"
    assert digest.message.split("\n") == [
        "Significant price change:",
        "Ford | US | today=24000.0 | prev=30000.0 | Δ%=-20.0",
        "Mini | GB | today=109996.0 | prev=100000.0 | Δ%=10.0",
        "Opel | DE | today=-50.0 | prev=-100.0 | Δ%=-50.0",
        "Toyota | JP | today=22000.0 | prev=20000.0 | Δ%=10.0",
    ]


def test_no_digest_without_alerts(changes):
    assert build_alert_digests(
        filter_significant_changes(changes, 60).withColumn("run_date", lit(day(5)))
    ).isEmpty()


def make_alerts_df(spark, n_alerts):
    metric_columns = dict.fromkeys(
        ("avg_price", "prev_avg_price", "pct_change"), lit(1.0)
    )
    key_columns = {
        "make": col("id").cast("string"),
        "country": lit("DE"),
        "run_date": lit(day(1)),
    }
    return spark.range(n_alerts).withColumns(key_columns | metric_columns)


def test_over_one_million_alerts_produce_single_sorted_digest(spark):
    (digest,) = build_alert_digests(make_alerts_df(spark, 1_000_001)).collect()
    assert (
        digest.subject == "[Price Trend] 2024-01-01 change ≥ 10.0% (1000001 affected)"
    )
    _, *lines = digest.message.split("\n")
    assert len(lines) == 1_000_001 and lines == sorted(lines)


def test_oversized_digest_raises_unless_splitting_is_enabled(spark, monkeypatch):
    monkeypatch.setattr("forecourt.operators.alerts.MAX_MESSAGE_BYTES", 500)
    with pytest.raises(ValueError, match="too many for one message"):
        build_alert_digests(make_alerts_df(spark, 25))
    parts = (
        build_alert_digests(make_alerts_df(spark, 25), lines_per_message=10)
        .orderBy("subject")
        .collect()
    )
    lines = [line for part in parts for line in part.message.split("\n")[1:]]
    assert len(parts) == 3 and len(lines) == 25 and lines == sorted(lines)


def test_splitting_digest_preserves_all_lines(spark):
    rows = [
        ("Velora", "DE", 2.0, 1.0, 100.0, run_date)
        for run_date in [day(1)] * 200 + [day(2)] * 3
    ]
    ddl = "make string, country string, avg_price double, prev_avg_price double, pct_change double, run_date date"
    *parts, unsplit_digest = (
        build_alert_digests(make_df(spark, rows, ddl), lines_per_message=50)
        .orderBy("subject")
        .collect()
    )
    assert [part.subject.partition("% ")[2] for part in parts] == [
        f"(200 affected) part {n} of 4" for n in range(1, 5)
    ]
    line_counts = [part.message.count("\n") for part in parts]
    assert sum(line_counts) == 200 and max(line_counts) < 75
    assert unsplit_digest.subject.endswith("(3 affected)")


def test_digest_parts_are_numbered_without_per_date_window(spark):
    alerts_df = make_alerts_df(spark, 500).withColumn(
        "run_date", when(col("id") % 2 == 0, lit(day(1)))
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        digests_df = build_alert_digests(alerts_df, lines_per_message=60)
        parts = digests_df.orderBy("subject").collect()
    for run_date, first_id in ((day(1), 0), (None, 1)):
        messages = [
            part.message.split("\n")[1:] for part in parts if part.run_date == run_date
        ]
        assert list(map(len, messages)) == [60, 60, 60, 60, 10]
        assert [line.split()[0] for lines in messages for line in lines] == sorted(
            map(str, range(first_id, 500, 2))
        )
    assert build_alert_digests(make_alerts_df(spark, 0), lines_per_message=60).isEmpty()
    assert "Window" not in get_physical_plan(digests_df)


@pytest.mark.parametrize("threshold", [0, 0.01, 1, 2.345, 10, 50])
def test_alert_cutoff_matches_rounding_before_comparison(spark, threshold):
    prices = []
    for sign in (1, -1):
        price = 100 + sign * alert_cutoff(threshold)
        prices += [price + step * math.ulp(price) for step in range(-20, 21)]
    prices_df = make_df(
        spark,
        [(price, 100.0) for price in prices],
        "avg_price double, prev_avg_price double",
    )
    for price, is_alert in prices_df.select(
        "avg_price", is_significant(threshold)
    ).collect():
        rounded_pct = Decimal(repr((price - 100) / 100 * 100)).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        assert is_alert == (abs(float(rounded_pct)) >= threshold)


def test_previous_date_is_global_not_per_group(spark):
    summary_df = make_df(
        spark,
        make_price_series([100, None, None, 200])
        + make_price_series([None, 5], make="Kia"),
        "price_summary",
    )
    assert previous_date(summary_df, day(4)) == day(2)
    assert filter_significant_changes(
        compare_dates(summary_df, day(4), day(2))
    ).isEmpty()
    assert previous_date(summary_df, day(1)) is None
    assert compare_dates(summary_df, day(1), None).isEmpty()


def test_preview_accepts_custom_columns_and_threshold(spark):
    rows = [
        listing(model="GT", mileage_km=100),
        listing(model="GT", mileage_km=110, uploaded_at=datetime(2024, 1, 2)),
    ]
    movers_df = find_movers_since(
        make_df(spark, rows, "listings"), day(1), 5, keys=["model"], value="mileage_km"
    )
    assert_same_rows(movers_df, [("GT", 105.0, 100.0, 5.0)])


def test_preview_scans_four_columns_and_shuffles_once(spark, sample_dir):
    plan = get_physical_plan(
        find_movers_since(read_table(spark, sample_dir, "listings"), date(2024, 2, 29))
    )
    assert plan.count(") Exchange") == 1
    assert (
        "ReadSchema: struct<uploaded_at:timestamp_ntz,make:string,country:string,price:double>"
        in plan
    )
