"""Tests for attributing price changes to uploads without shuffling uploads that follow a group's last change."""

from datetime import timedelta
from math import inf, nan

import pytest

from forecourt.operators import explanations
from forecourt.operators.explanations import attribute_price_changes
from forecourt.operators.joins import lookup_join
from tests.builders import NOON, day, make_df, listing
from tests.comparison import assert_same_rows

GROUP = ("Velora", "DE")


def make_upload_listings(
    day_number: int, upload_id: int, *prices: float | None, make: str | None = "Velora"
) -> list[dict]:
    uploaded_at = NOON + timedelta(day_number - 1)
    return [
        listing(make, price=price, upload_id=upload_id, uploaded_at=uploaded_at)
        for price in prices
    ]


@pytest.fixture
def joined_uploads(monkeypatch) -> list[tuple[str, int]]:
    """Capture the (make, upload_id) pairs passed to the daily lookup join."""
    captured = []

    def spy_lookup_join(uploads_df, *args):
        captured.extend(map(tuple, uploads_df.select("make", "upload_id").collect()))
        return lookup_join(uploads_df, *args)

    monkeypatch.setattr(explanations, "lookup_join", spy_lookup_join)
    return captured


@pytest.fixture
def settling(spark):
    """Listings where one make's average price changes only on day 2 and a smaller make's never changes."""
    rows = [
        row
        for n, price in enumerate([100, 200, 150, 150, 150], 1)
        for row in make_upload_listings(n, n, price)
    ]
    return make_df(
        spark,
        rows
        + make_upload_listings(1, 1, 50, make="Calm")
        + make_upload_listings(2, 2, 50, make="Calm"),
        "listings",
    )


def test_uploads_after_last_price_change_are_not_joined(settling, joined_uploads):
    assert_same_rows(
        attribute_price_changes(settling), [(day(2), *GROUP, 2, 1, 100.0, 150.0, 100.0)]
    )
    assert sorted(joined_uploads) == [("Velora", 1), ("Velora", 2)]


def test_only_large_groups_are_broadcast(settling, joined_uploads, monkeypatch):
    monkeypatch.setattr(explanations, "MAX_LARGE_GROUPS", 2)
    assert_same_rows(
        attribute_price_changes(settling), [(day(2), *GROUP, 2, 1, 100.0, 150.0, 100.0)]
    )
    assert sorted(joined_uploads) == [
        ("Calm", 1),
        ("Calm", 2),
        ("Velora", 1),
        ("Velora", 2),
    ]


def test_counts_duplicates_and_ignores_invalid_rows(spark, no_broadcast):
    rows = (
        make_upload_listings(1, 1, 100, 100, None, nan)
        + make_upload_listings(2, 1, 100)
        + make_upload_listings(3, 2, 250, 250, inf, 0, -1)
    )
    rows += (
        make_upload_listings(3, 1, 100)
        + make_upload_listings(1, 1, 1, make=None)
        + make_upload_listings(2, 2, 9, make=None)
    )
    rows += make_upload_listings(1, 1, 1, make="") + make_upload_listings(
        2, 2, 1e30, 1e30, 2e30, make=""
    )
    expected = [
        (day(3), *GROUP, 2, 2, 100.0, 150.0, 100.0),
        (day(3), *GROUP, 1, 1, 100.0, 150.0, 160.0),
    ]
    expected += [(day(2), "", "DE", 2, 3, 1.0, 1e30, 1.0)]
    assert_same_rows(
        attribute_price_changes(make_df(spark, rows, "listings")), expected
    )


def test_empty_input_produces_no_price_changes(spark):
    assert_same_rows(attribute_price_changes(make_df(spark, [], "listings")), [])
