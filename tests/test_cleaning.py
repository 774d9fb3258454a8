"""Test the full cleaning pipeline against a step-by-step reference implementation in plain Python."""

import math
import statistics
from collections import Counter, defaultdict

import pytest

from forecourt.queries.averages import cleaned_snapshot
from forecourt.sources.tables import read_table
from tests.builders import cleaned
from tests.comparison import assert_same_rows


def has_valid_price(row) -> bool:
    return row.price is not None and 0 < row.price < math.inf


def get_latest_per_listing(rows) -> list:
    oldest_first = sorted(
        rows, key=lambda row: (row.uploaded_at, row.upload_id, -row.price)
    )
    latest_by_id = {
        row.listing_id: row for row in oldest_first if row.listing_id is not None
    }
    return [*latest_by_id.values(), *(row for row in rows if row.listing_id is None)]


def filter_price_outliers(rows) -> list:
    if len(rows) < 20:
        return rows
    median = statistics.median(row.price for row in rows)
    return [row for row in rows if row.price <= 5 * median and median <= 5 * row.price]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_row_counts_and_averages_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    listings = read_table(spark, data_dir, "listings").drop("remarks").collect()
    uploads = (
        read_table(spark, data_dir, "uploads")
        .orderBy("uploaded_at", "upload_id")
        .collect()
    )
    latest_id_by_object = {
        (upload.bucket, upload.object_key): upload.upload_id for upload in uploads
    }
    superseded_ids = {upload.upload_id for upload in uploads} - set(
        latest_id_by_object.values()
    )
    row_counts = Counter()
    invalid_counts = Counter()
    rows_by_group = defaultdict(list)
    for row in listings:
        row_counts[row.upload_id] += 1
        invalid_counts[row.upload_id] += not (
            has_valid_price(row)
            and (row.make or "").strip(" ")
            and (row.country or "").strip(" ")
        )
        rows_by_group[cleaned(row.make), cleaned(row.country)].append(row)

    expected = []
    for key, rows in rows_by_group.items():
        current_rows = [row for row in rows if row.upload_id not in superseded_ids]
        accepted_rows = [
            row
            for row in current_rows
            if 4 * invalid_counts[row.upload_id] <= row_counts[row.upload_id]
        ]
        valid_rows = [row for row in accepted_rows if all(key) and has_valid_price(row)]
        deduplicated_rows = get_latest_per_listing(valid_rows)
        inlier_prices = [row.price for row in filter_price_outliers(deduplicated_rows)]
        stage_counts = [
            len(stage)
            for stage in (
                rows,
                current_rows,
                accepted_rows,
                valid_rows,
                deduplicated_rows,
                inlier_prices,
            )
        ]
        removed_counts = [
            before - after for before, after in zip(stage_counts, stage_counts[1:])
        ]
        expected.append(
            (
                *key,
                len(rows),
                *removed_counts,
                len(inlier_prices),
                statistics.fmean(inlier_prices) if inlier_prices else None,
            )
        )
    assert_same_rows(cleaned_snapshot(spark, data_dir), expected)
