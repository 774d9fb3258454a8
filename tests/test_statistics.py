"""Test exact and approximate statistics against NumPy and pandas reference results."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from forecourt.operators import estimates
from forecourt.operators.outliers import sigma_clipped_averages
from forecourt.operators.quantiles import exact_quantiles, price_histogram
from forecourt.queries import estimates as estimate_queries
from forecourt.queries.averages import normalized_key_snapshot
from forecourt.session import session_settings
from forecourt.sources.tables import read_table, table_path
from tests.builders import cleaned, make_df, listing, read_valid_prices
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def groups() -> dict[str, list[float]]:
    rng = random.Random(0)
    return {
        "single": [5.0],
        "equal": [0.1] * 30,
        "ties": [rng.choice([1.0, 2.0, 3.0]) for _ in range(41)],
        "close": [20_000 + rng.random() for _ in range(200)] + [20_002.0],
        "skewed": [rng.lognormvariate(9, 1) for _ in range(500)],
        "nested outliers": [100.0 + n for n in range(40)]
        + [10.0**n for n in range(3, 17)],
    }


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def make_listings_df(spark, groups):
    return make_df(
        spark,
        [
            listing(make, price=price)
            for make, prices in groups.items()
            for price in prices
        ],
        "listings",
    )


@pytest.mark.parametrize("trim_one_in", [None, 7])
def test_quantiles_are_exact(spark, groups, trim_one_in):
    quantiles = {"least": 0.0, "low": 0.1, "middle": 0.5, "most": 1.0}
    expected = []
    for make, prices in groups.items():
        n_trim = len(prices) // 7
        trimmed_mean = (
            [np.mean(sorted(prices)[n_trim : len(prices) - n_trim])]
            if trim_one_in
            else []
        )
        expected.append(
            (
                make,
                len(prices),
                *np.quantile(prices, list(quantiles.values())),
                *trimmed_mean,
            )
        )
    histogram = price_histogram(make_listings_df(spark, groups), ["make"])
    assert_same_rows(
        exact_quantiles(histogram, quantiles, ["make"], trim_one_in=trim_one_in),
        expected,
    )


@pytest.mark.parametrize("max_prices_in_row", [2, 10_000])
def test_in_row_and_distributed_sigma_clipping_match_numpy(
    spark, groups, max_prices_in_row
):
    expected = []
    for make, prices in groups.items():
        inliers, n_passes = np.array(prices), 0
        while (
            n_passes < 4
            and np.ptp(inliers)
            and (
                is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
            ).any()
        ):
            inliers = inliers[~is_outlier]
            n_passes = n_passes + 1
        expected.append(
            (make, "DE", len(prices), len(inliers), n_passes, inliers.mean())
        )
    clipped = sigma_clipped_averages(
        make_listings_df(spark, groups),
        max_passes=4,
        max_prices_in_row=max_prices_in_row,
    )
    assert_same_rows(clipped, expected)


def test_averages_by_normalized_keys(spark, data_dir):
    rows_by_key = {}
    for row in (
        read_table(spark, data_dir, "listings")
        .select("make", "country", "price")
        .collect()
    ):
        rows_by_key.setdefault((cleaned(row.make), cleaned(row.country)), []).append(
            row
        )
    expected = []
    for key, rows in rows_by_key.items():
        prices = [
            row.price
            for row in rows
            if row.price is not None and math.isfinite(row.price)
        ]
        expected.append(
            (
                *key,
                len(rows),
                len({row[:2] for row in rows}),
                np.mean(prices) if prices else None,
            )
        )
    assert_same_rows(normalized_key_snapshot(spark, data_dir), expected)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    prices_by_group = read_valid_prices(data_dir)
    rows = estimate_queries.approx_price_quantiles(spark, data_dir).collect()
    assert {(row.make, row.country): row.n_rows for row in rows} == {
        key: len(prices) for key, prices in prices_by_group.items()
    }
    for row in rows:
        prices = np.sort(prices_by_group[row.make, row.country])
        for q, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert (
                abs(np.flatnonzero(prices == estimate) + 1 - q * len(prices)).min()
                <= 0.002 * len(prices) + 1
            )


def test_approx_distinct_listing_counts_are_within_tolerance(spark, data_dir):
    ids_by_country = {}
    for row in (
        read_table(spark, data_dir, "listings").dropna(subset="listing_id").collect()
    ):
        ids_by_country.setdefault(row.country, {}).setdefault(
            row.uploaded_at.date(), []
        ).append(row.listing_id)
    rows = estimate_queries.approx_distinct_listings(spark, data_dir).collect()
    assert len(rows) == sum(map(len, ids_by_country.values()))
    for row in rows:
        ids_by_date = ids_by_country[row.country]
        cumulative_ids = {
            listing_id
            for date, ids in ids_by_date.items()
            if date <= row.upload_date
            for listing_id in ids
        }
        assert row.n_rows == len(ids_by_date[row.upload_date])
        assert row.day_adverts == pytest.approx(
            len(set(ids_by_date[row.upload_date])), rel=0.04, abs=1
        )
        assert row.total_adverts == pytest.approx(len(cumulative_ids), rel=0.04, abs=1)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    counts = pd.read_parquet(
        table_path(data_dir, "listings"), columns=["make", "country", "model"]
    )
    counts = counts.fillna("<null>").value_counts()
    rows = (
        estimate_queries.approx_heavy_groups(spark, data_dir).fillna("<null>").collect()
    )
    heavy_hitters = {row[:3]: row.est_rows for row in rows}
    assert set(counts[counts >= 0.002 * counts.sum()].index) <= set(heavy_hitters)
    assert set(heavy_hitters) <= set(counts[counts >= 0.001 * counts.sum()].index)
    assert all(
        abs(estimate - counts[key]) <= 0.0005 * counts.sum()
        for key, estimate in heavy_hitters.items()
    )


def test_stratified_sample_is_complete_for_small_groups_and_representative_for_large(
    spark, data_dir
):
    prices_by_group = read_valid_prices(data_dir)
    rows = estimate_queries.sampled_snapshot(spark, data_dir).collect()
    assert len(rows) == len(prices_by_group)
    for row in rows:
        prices = prices_by_group[row.make, row.country]
        assert (row.n_rows, row.n_sampled) == (len(prices), min(len(prices), 200))
        tolerance = 4 * prices.std() / math.sqrt(200) if len(prices) > 200 else 1e-6
        assert row.est_avg_price == pytest.approx(prices.mean(), abs=tolerance)


def test_sample_depends_on_seed_but_not_on_partitioning(spark, sample_dir, tmp_path):
    pd.read_parquet(
        table_path(sample_dir, "listings"), dtype_backend="pyarrow"
    ).to_parquet(table_path(str(tmp_path), "listings"), row_group_size=2000)

    def draw_sample(seed: int) -> list[str]:
        return sorted(
            map(
                repr,
                estimates.sample_groups(
                    read_table(spark, str(tmp_path), "listings"), 5, seed
                ).collect(),
            )
        )

    baseline = draw_sample(seed=1)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        assert draw_sample(seed=1) == baseline
    assert draw_sample(seed=2) != baseline
