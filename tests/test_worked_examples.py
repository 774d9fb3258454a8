"""Edge case tests for report queries, using small inputs and hand-calculated expected results."""

from datetime import datetime, time, timedelta
from math import inf, nan

import pytest

from forecourt.cli import discover_queries
from tests.awkward_tables import write_tables
from tests.builders import day, listing, payload, make_price_series
from tests.comparison import assert_same_rows

GROUP = ("Velora", "DE")


def at(day_number: int, seconds: float = 0) -> datetime:
    return datetime.combine(day(day_number), time.min) + timedelta(seconds=seconds)


def write(
    upload_id: int, key: str, uploaded_at: datetime = at(1), bucket: str = "main"
) -> tuple:
    return upload_id, bucket, key, 1, uploaded_at


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: discover_queries()[name](
        spark, write_tables(tmp_path, tables)
    )


def test_feed_is_silent_only_beyond_three_times_its_typical_interval(query):
    upload_days = {
        "late/a.csv": (78, 80, 82, 84, 95),
        "just/a.csv": (79, 81, 83, 85),
        "new/a.csv": (1, 2, 3),
    }
    upload_days["notes/a.txt"] = (1, 2, 3, 4)
    uploads = [
        write(100 * n + day_number, key, at(day_number))
        for n, key in enumerate(upload_days)
        for day_number in upload_days[key]
    ]
    assert_same_rows(
        query("silent_feeds", uploads=uploads), [("main", "late", 4, day(84), 2.0, 7)]
    )


def test_band_alert_requires_ten_varying_prices_and_four_standard_deviations(query):
    baseline_prices = [99, 101] * 5 + [100]
    rows = (
        make_price_series([*baseline_prices, None, 104.5])
        + make_price_series([*baseline_prices, 103.9], "Near")
        + make_price_series([*baseline_prices[:9], 500], "Short")
    )
    result_df = query(
        "adaptive_band_alerts",
        price_summary=rows + make_price_series([100] * 12 + [500], "Flat"),
    )
    assert_same_rows(result_df, [(day(13), *GROUP, 104.5, 100.0, 1.0, 4.5)])


def test_ten_percent_price_change_is_attributed_to_each_upload(query):
    rows = [
        listing(),
        listing(price=130, upload_id=2, uploaded_at=at(2)),
        listing(upload_id=3, uploaded_at=at(3, -1)),
    ]
    rows += [
        listing(price=0, upload_id=4, uploaded_at=at(2)),
        listing(price=153, upload_id=5, uploaded_at=at(3)),
    ]
    expected = [
        (day(2), *GROUP, 2, 1, 100.0, 110.0, 100.0),
        (day(2), *GROUP, 3, 1, 100.0, 110.0, 115.0),
    ]
    assert_same_rows(query("alert_attribution", listings=rows), expected)


def test_spread_breaks_ties_by_country(query):
    prices = [
        ("FR", 100),
        ("DE", 100),
        ("US", 250),
        ("IT", 250),
        ("IT", 1),
        ("ES", inf),
        (None, 999),
    ]
    rows = [
        ("Velora", country, price, day(1)) for country, price in prices
    ] + make_price_series([5], "Alone")
    expected = [(day(1), "Velora", 4, "DE", 100.0, "IT", 250.0, 2.5)]
    assert_same_rows(query("cross_country_spread", price_summary=rows), expected)


def test_market_price_uses_snapshot_strictly_before_upload_date(query):
    rows = [
        listing(listing_id=1),
        listing(listing_id=2, uploaded_at=at(4)),
        listing(price=-1),
    ]
    result_df = query(
        "listing_vs_market",
        listings=rows,
        price_summary=make_price_series([50, None, 0, 400]),
    )
    assert_same_rows(
        result_df,
        [
            (1, 1, *GROUP, 100.0, None, None, None),
            (1, 2, *GROUP, 100.0, day(1), 50.0, 2.0),
        ],
    )


def test_top_movers_keeps_five_per_direction_and_breaks_ties_by_make(query):
    new_prices = dict.fromkeys("EDCBA", 200) | {"Z": 300, "Same": 100, "Down": 50}
    rows = [
        row
        for make, price in new_prices.items()
        for row in make_price_series([100, None, price], make)
    ]
    expected = [
        (day(3), "DE", "up", rank, make, new_prices[make] / 100)
        for rank, make in enumerate("ZABCD", 1)
    ]
    assert_same_rows(
        query("top_movers", price_summary=rows),
        [*expected, (day(3), "DE", "down", 1, "Down", 0.5)],
    )


def test_rollup_distinguishes_totals_from_null_keys(query):
    result_df = query(
        "price_rollup",
        listings=[
            listing(),
            listing(),
            listing(None, price=400),
            listing(None, price=nan),
        ],
    )
    assert result_df.count() == 12
    assert_same_rows(
        result_df.filter("all_countries AND all_months").select(
            "make", "all_makes", "n_rows", "n_priced", "avg_price"
        ),
        [
            ("Velora", False, 2, 2, 100.0),
            (None, False, 2, 1, 400.0),
            (None, True, 4, 3, 200.0),
        ],
    )


def test_row_stays_in_trailing_window_for_seven_days(query):
    rows = [
        listing(),
        listing(),
        listing(price=400, uploaded_at=at(7)),
        listing(price=None, uploaded_at=at(8)),
    ]
    expected = [(day(n), *GROUP, 2, 100.0) for n in range(1, 7)]
    expected += [(day(7), *GROUP, 3, 200.0), (day(8), *GROUP, 1, 400.0)]
    assert_same_rows(query("trailing_window_snapshot", listings=rows), expected)


def test_deduplication_ranks_versions_by_timestamp_then_upload_id_then_price(query):
    versions = [
        (900, 9, at(1)),
        (800, 1, at(2)),
        (300, 2, at(2)),
        (200, 2, at(2)),
        (nan, 3, at(3)),
    ]
    rows = [
        listing(price=price, listing_id=1, upload_id=n, uploaded_at=uploaded_at)
        for price, n, uploaded_at in versions
    ]
    result_df = query("deduplicated_snapshot", listings=[*rows, listing(), listing()])
    assert_same_rows(result_df, [(*GROUP, 6, 400.0, 3, 400 / 3)])


def test_outliers_differ_from_median_by_more_than_factor_of_five(query):
    prices = [19, 20, *[90] * 8, *[110] * 7, 500, 501, 501]
    rows = [listing(price=price) for price in prices] + [
        listing("Few", price=price) for price in prices[1:]
    ]
    expected = [
        (1, None, *GROUP, price, 100.0, side)
        for price, side in [(19.0, "low"), *[(501.0, "high")] * 2]
    ]
    assert_same_rows(query("price_outliers", listings=rows), expected)


def test_replaced_file_is_excluded_starting_on_replacement_date(query):
    uploads = [
        write(1, "a.csv"),
        write(2, "a.csv", at(2)),
        write(3, "a.csv", at(2)),
        write(4, "a.csv", at(2), "other"),
    ]
    rows = [listing(), listing(price=300, upload_id=9)]
    rows += [
        listing(price=price, upload_id=n, uploaded_at=at(2))
        for n, price in ((2, 7_000), (3, 500))
    ]
    result_df = query("replaced_file_history", listings=rows, uploads=uploads)
    assert_same_rows(
        result_df, [(*GROUP, 200.0, day(1), 2), (*GROUP, 400.0, day(2), 2)]
    )


def test_profile_counts_blanks_zeros_and_code_points(query):
    values = [("", 0.0), ("  ", -0.0), ("\t", nan), ("𝒱𝒱𝒱", nan), (None, nan)]
    result_df = query(
        "landing_profile",
        listings=[listing(make, price=price) for make, price in values],
    )
    assert_same_rows(
        result_df.filter("column_name IN ('make', 'price', 'model')"),
        [
            ("make", 5, 1, 4, 1, 2, 3),
            ("price", 5, 0, 2, 3, None, None),
            ("model", 5, 5, 0, 0, 0, None),
        ],
    )


def test_duplicate_file_detection_ignores_bom_and_line_endings(query):
    files = [
        (1, "a.csv", at(2), "x\ny"),
        (2, "b.CSV", at(1), "\ufeffx\r\ny\r\n\n"),
        (3, "c.csv", at(1), "x\ny\n"),
    ]
    files += [(4, "d.txt", at(1), "x\ny"), (5, "e.csv", at(1), "x\ry")]
    files += [(6, "f.csv", at(1), ""), (7, "g.csv", at(1), "\n")]
    assert_same_rows(
        query("duplicate_files", upload_files=files),
        [(1, "a.csv", 2, 3), (3, "c.csv", 2, 3)],
    )


def test_reconciliation_deduplicates_redelivered_events(query):
    uploads = [
        write(n, key)
        for n, key in enumerate(["a b.csv", "twice.csv", "twice.csv", "quiet.txt"])
    ]
    events = [(1, at(1, n), payload("a+b.csv", "twice.csv")) for n in (0, 1)] + [
        (2, at(1), payload(""))
    ]
    expected = [
        ("twice.csv", 2, 1, "count_differs"),
        ("quiet.txt", 1, 0, "unannounced"),
        ("", 0, 1, "unknown_object"),
    ]
    assert_same_rows(
        query("notification_reconcile", uploads=uploads, upload_events=events).drop(
            "bucket"
        ),
        expected,
    )


def test_previous_snapshot_date_considers_any_date_with_rows(query):
    result_df = query(
        "previous_snapshot_date",
        price_summary=make_price_series([1]) * 2 + [(None, None, None, day(3))],
    )
    assert_same_rows(
        result_df,
        [
            (day(1), None, 2),
            (day(2), day(1), 0),
            (day(3), day(1), 1),
            (day(4), day(3), 0),
        ],
    )


# Uploads occur one minute before the end of February, the point at which the streams restart.
DELAYS = (60, 61, 3_600, 3_601, -1)
DELAYED_EVENT_TABLES = {
    "uploads": [write(n, f"{n}.csv", at(61, -60)) for n in range(len(DELAYS))],
    "upload_events": [
        (n + id_offset, at(61, delay - 60), payload(f"{n}.csv"))
        for n, delay in enumerate(DELAYS)
        for id_offset in (0, 9)
    ],
}


def test_notifications_are_on_time_within_one_minute_and_matched_within_one_hour(query):
    assert_same_rows(
        query("notification_latency", **DELAYED_EVENT_TABLES),
        [(day(60), 5, 1, 2, 2, 3_721 / 3, 3_600.0)],
    )


def test_stream_matches_across_restart_and_selects_lowest_event_id(query):
    result_df = query("stream_notification_match", **DELAYED_EVENT_TABLES).select(
        "upload_id", "event_id"
    )
    assert_same_rows(result_df, enumerate([0, 1, 2, None, None]))


def test_drift_is_measured_against_most_frequent_header_per_feed(query):
    bodies = ["a,c,d", "a,b", "a,b\n1,2", "b,a", ""]
    files = [(n, f"feed/{n}.csv", at(n), body) for n, body in enumerate(bodies, 1)] + [
        (9, "other/a.csv", at(1), "z")
    ]
    expected = [
        ("feed", "a,c,d", "c,d", "b", 1, at(1), at(1)),
        ("feed", "b,a", "", "", 1, at(4), at(4)),
    ]
    assert_same_rows(query("header_drift", upload_files=files), expected)


def test_feed_concentration_reports_largest_feed_and_average_excluding_it(query):
    rows = [listing(upload_id=1 + n % 2) for n in range(15)] + [
        listing(price=500, upload_id=9)
    ] * 5
    rows += [listing("Few")] * 19
    result_df = query(
        "feed_concentration",
        listings=rows,
        uploads=[write(1, "big/a.csv"), write(2, "big/b.csv")],
    )
    assert_same_rows(result_df, [(*GROUP, 20, 2, "big", 0.75, 200.0, 500.0)])


def test_snapshot_health_counts_duplicates_invalid_groups_and_date_gaps(query):
    rows = (
        make_price_series([100, None, None, 100])
        + make_price_series([0])
        + make_price_series([nan], "Broken")
        + [(None, "DE", 5.0, day(1))]
    )
    assert_same_rows(
        query("snapshot_health", price_summary=rows),
        [(day(1), 3, 1, 2, 0), (day(4), 1, 0, 0, 2)],
    )


def test_late_arriving_row_updates_aggregate_for_its_event_date(query):
    arrivals = [(1, at(2)), (2, at(2, 1)), (6, at(80))]
    rows = [
        listing(price=price, listed_at=at(1), uploaded_at=uploaded_at)
        for price, uploaded_at in arrivals
    ]
    assert_same_rows(
        query("stream_daily_prices", listings=[*rows, listing()]),
        [(day(1), *GROUP, 3, 2, 3.0)],
    )


def test_upload_is_flagged_when_majority_of_at_least_five_rows_are_outliers(
    query, no_broadcast
):
    prices = {
        1: [401, 401, 24, 400, 25],
        2: [401, 401, 401, 100, 100, 100],
        3: [401] * 4,
    }
    rows = [
        listing(price=price, upload_id=n, uploaded_at=at(59 + i))
        for n in prices
        for i, price in enumerate(prices[n])
    ]
    history = make_price_series([7, 100]) + make_price_series([1], "Gone")
    result_df = query(
        "stream_upload_screen", listings=[*rows, listing("Gone")], price_summary=history
    )
    assert_same_rows(
        result_df, [(1, 5, 2, 1, True), (2, 6, 3, 0, False), (3, 4, 4, 0, False)]
    )


def test_last_known_change_spans_date_gaps(query):
    rows = (
        make_price_series([10, 50, *[None] * 70, 100, 0])
        + make_price_series([80], "Once")
        + make_price_series([None, 20])
    )
    expected = [
        (*GROUP, day(73), 100.0, day(2), 50.0, 2.0),
        ("Once", "DE", day(1), 80.0, None, None, None),
    ]
    assert_same_rows(query("stream_last_known_change", price_summary=rows), expected)
