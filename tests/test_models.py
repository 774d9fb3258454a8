"""Test models against brute-force results, synthetic patterns and held-out data."""

import math
import random
from datetime import date, datetime, timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest

from forecourt.models import valuation
from forecourt.models.effects import fit_effects
from forecourt.models.forecast import forecast_prices, score_forecast
from forecourt.models.level_shifts import find_stable_periods
from forecourt.models.segments import segment_groups
from forecourt.models.upload_scores import score_uploads
from forecourt.operators.snapshots import usable_rows
from forecourt.queries.scenario import split_by_arrival
from forecourt.sources.tables import read_table
from tests.builders import day, make_df, listing, make_price_series, read_valid_prices
from tests.comparison import assert_same_rows


def test_effects_are_independent_of_dense_country_limit(spark, awkward_dir):
    listings = read_table(spark, awkward_dir, "listings")
    assert_same_rows(
        fit_effects(listings, sweeps=3),
        fit_effects(listings, sweeps=3, max_dense_countries=1),
    )


def test_stable_periods_match_minimum_cost_segmentation(spark):
    rng = random.Random(0)
    histories = {
        f"make {n}": [
            rng.choice([100, 120, 170]) + rng.random() for _ in range(1 + n % 10)
        ]
        for n in range(30)
    }
    expected = []
    for make, prices in histories.items():
        log_prices, n = np.log(prices), len(prices)
        splits = (
            list(pairwise([0, *cuts, n]))
            for k in range(n)
            for cuts in combinations(range(1, n), k)
        )
        best_split = min(
            splits,
            key=lambda split: sum(
                log_prices[a:b].var() * (b - a) + 0.05 for a, b in split
            ),
        )
        expected += [
            (make, "DE", day(a + 1), day(b), b - a, math.exp(log_prices[a:b].mean()))
            for a, b in best_split
        ]
    rows = [
        row
        for make, prices in histories.items()
        for row in make_price_series(prices, make)
    ]
    rows += make_price_series([math.nan, -1, 1], "make 9") + make_price_series(
        [5], None
    )
    assert_same_rows(
        find_stable_periods(make_df(spark, rows, "price_summary")), expected
    )


def test_groups_are_assigned_to_nearest_centroid(spark, sample_dir):
    groups = segment_groups(read_table(spark, sample_dir, "listings")).toPandas()
    quartiles = {
        key: np.quantile(prices, [0.25, 0.5, 0.75])
        for key, prices in read_valid_prices(sample_dir).items()
        if len(prices) >= 20
    }
    assert_same_rows(
        groups.drop(columns="segment").values,
        [(*key, q[1], q[2] / q[0]) for key, q in quartiles.items()],
    )
    points = np.log(groups[["median_price", "spread"]].to_numpy())
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(groups.segment) == set(range(5))
    centroids = np.array(
        [points[groups.segment == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        == groups.segment
    ).mean() >= 0.99


@pytest.mark.parametrize(
    "prices",
    [[7.0] * 3, [1.0, 2.0, 2.0], [10.0] * 30 + [10.001, 10.002, 10.003, 900.0]],
)
def test_segmentation_handles_few_distinct_points(spark, prices):
    rows = [listing(f"make {n}", price=price) for n, price in enumerate(prices)]
    labels = {
        (row.median_price, row.segment)
        for row in segment_groups(
            make_df(spark, rows, "listings"), min_rows=1
        ).collect()
    }
    assert sorted(labels) == [
        (price, segment) for segment, price in enumerate(sorted(set(prices)))
    ]


@pytest.mark.parametrize("last_training_day", [date(2024, 3, 10), date(2024, 3, 24)])
def test_forecast_accuracy_on_held_out_week(spark, sample_dir, last_training_day):
    history = read_table(spark, sample_dir, "price_summary")
    score = score_forecast(forecast_prices(history, last_training_day), history)
    assert score.n_scored > 1000 and 0.7 <= score.coverage <= 0.92
    assert score.error <= score.last_level_error


def test_forecast_follows_trend_without_data_leakage(spark):
    rows = make_price_series(
        [100 * 1.005**n for n in range(30)] + [1e6], "Rising"
    ) + make_price_series([1.7e308, math.nan], "Stale")
    rows += make_price_series([None] * 30 + [5], "Later")
    forecast = forecast_prices(make_df(spark, rows, "price_summary"), day(30)).collect()
    assert len(forecast) == 14
    assert all(
        0 < row.low_price <= row.forecast_price <= row.high_price < math.inf
        for row in forecast
    )
    rising_prices = sorted(
        row.forecast_price for row in forecast if row.make == "Rising"
    )
    assert rising_prices == pytest.approx([100 * 1.005**n for n in range(30, 37)])


def test_saved_valuation_beats_group_median_and_handles_unseen_inputs(
    spark, sample_dir, tmp_path
):
    train_df, test_df = split_by_arrival(
        usable_rows(read_table(spark, sample_dir, "listings")), "uploaded_at"
    )
    valuation.save_valuation(valuation.fit_valuation(train_df), str(tmp_path / "model"))
    terms = valuation.load_valuation(spark, str(tmp_path / "model"))
    score = valuation.score_valuation(
        valuation.predict_prices(terms, test_df), train_df
    )
    assert score.n_rows == test_df.count() and score.error < 0.5 * score.baseline_error

    unseen_rows = [
        listing("Unseen", "ZZ"),
        listing("Unseen", "ZZ", model="?", model_year=-(2**31), mileage_km=2**31 - 1),
    ]
    first, second = (
        row.predicted_price
        for row in valuation.predict_prices(
            terms, make_df(spark, unseen_rows, "listings")
        ).collect()
    )
    assert first == second and 1000 < first < 100_000


def test_valuation_handles_single_row_and_empty_training_data(spark):
    listings = make_df(spark, [listing(price=500)], "listings")
    assert valuation.predict_prices(
        valuation.fit_valuation(listings), listings
    ).first().predicted_price == pytest.approx(500)
    assert valuation.predict_prices(
        valuation.fit_valuation(listings.limit(0)), listings
    ).isEmpty()


def test_injected_anomalies_rank_first_with_correct_reason(spark):
    rng, uploads, rows = random.Random(0), [], []
    baseline = {"n_rows": 20, "hour": 8, "country": "DE", "factor": 1}
    anomalies = {
        "size": {"n_rows": 600},
        "timing": {"hour": 20},
        "mix": {"country": "BR"},
        "price": {"factor": 100},
        "quality": {"factor": 0},
    }
    profiles = [("north", baseline | anomaly) for anomaly in anomalies.values()] + [
        ("north", baseline)
    ] * 40
    profiles += [("night", baseline | {"hour": 20, "country": "BR"})] * 20
    for upload_id, (feed, profile) in enumerate(profiles):
        uploaded_at = datetime(
            2024, 1, 1, profile["hour"], rng.randrange(60)
        ) + timedelta(days=upload_id)
        uploads.append((upload_id, "main", f"{feed}/stock.csv", 1, uploaded_at))
        prices = (
            rng.uniform(90, 110) * profile["factor"]
            for _ in range(profile["n_rows"] + rng.randrange(5))
        )
        rows += [
            listing(
                "Velora",
                profile["country"],
                price,
                upload_id=upload_id,
                uploaded_at=uploaded_at,
            )
            for price in prices
        ]
    ranked = (
        score_uploads(
            make_df(spark, rows, "listings"), make_df(spark, uploads, "uploads")
        )
        .orderBy("rank")
        .collect()
    )
    assert [row.rank for row in ranked] == list(range(1, len(profiles) + 1))
    assert {(row.upload_id, row.main_reason) for row in ranked[:5]} == set(
        enumerate(anomalies)
    )
