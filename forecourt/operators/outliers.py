"""Outlier detection for placeholder and mistyped prices, and averages that exclude them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from forecourt.config import GROUP_KEYS
from forecourt.operators.joins import lookup_join
from forecourt.operators.quantiles import MEDIAN, exact_quantiles, price_histogram
from forecourt.operators.snapshots import usable_rows
from forecourt.workspace import materialize, materialize_with_metrics

MAX_PRICES_IN_ROW = 100_000


def find_price_outliers(
    listings: DataFrame, factor: float = 5.0, min_rows: int = 20
) -> DataFrame:
    """Return the usable rows priced more than ``factor`` times above or below their group's exact median."""
    usable = usable_rows(listings).select(
        "upload_id", "listing_id", *GROUP_KEYS, "price"
    )
    medians = exact_quantiles(price_histogram(usable), MEDIAN, min_rows=min_rows).drop(
        "n_rows"
    )
    price = col("price")
    median = col("median_price")
    side = when(price > factor * median, "high").when(factor * price < median, "low")
    flagged = lookup_join(usable, medians, GROUP_KEYS).select(
        *usable.columns, median, side.alias("side")
    )
    return flagged.filter(col("side").isNotNull())


def sigma_clipped_averages(
    listings: DataFrame,
    sigmas: float = 3.0,
    max_passes: int = 10,
    max_prices_in_row: int = MAX_PRICES_IN_ROW,
) -> DataFrame:
    """Average each group after iteratively removing prices over ``sigmas`` standard deviations from the mean.

    Clipping runs on a histogram of distinct prices. A group with at most ``max_prices_in_row`` of them
    is collected into one row and clipped in a UDF. Larger groups stay distributed and need a job per pass.
    """
    if sigmas < 1:
        raise ValueError("Clipping at less than one deviation can remove every price")
    histogram = materialize(price_histogram(usable_rows(listings)))
    large_group_sizes = (
        histogram.groupBy(*GROUP_KEYS).count().filter(col("count") > max_prices_in_row)
    )
    large_groups, metrics = materialize_with_metrics(
        large_group_sizes.drop("count"), n_groups=count("*")
    )
    if not metrics["n_groups"]:
        return _clip_in_row(histogram, sigmas, max_passes)
    small_results = _clip_in_row(
        lookup_join(histogram, large_groups, GROUP_KEYS, "left_anti"),
        sigmas,
        max_passes,
    )
    large_results = _clip_distributed(
        lookup_join(histogram, large_groups, GROUP_KEYS, "left_semi"),
        sigmas,
        max_passes,
    )
    return small_results.unionByName(large_results)


def _clip_in_row(histogram: DataFrame, sigmas: float, max_passes: int) -> DataFrame:
    @arrow_udf("n_rows bigint, n_kept bigint, n_rounds int, avg_price double")
    def clip(groups: pa.Array) -> pa.Array:
        """Apply vectorized sigma clipping to all groups in an Arrow batch."""
        group_ids = np.repeat(np.arange(len(groups)), groups.value_lengths().to_numpy())
        price, weight = (field.to_numpy() for field in groups.flatten().flatten())

        def sum_by_group(values: np.ndarray) -> np.ndarray:
            return np.bincount(group_ids, values, len(groups))

        n_rows = sum_by_group(weight)
        n_passes = np.zeros(len(groups), np.int32)
        for _ in range(max_passes):
            n_kept = sum_by_group(weight)
            abs_deviation = np.where(
                weight > 0,
                np.abs(price - (sum_by_group(weight * price) / n_kept)[group_ids]),
                0,
            )
            stddev = np.sqrt(
                sum_by_group(weight * abs_deviation**2) / np.maximum(n_kept - 1, 1)
            )
            is_outlier = abs_deviation > sigmas * stddev[group_ids]
            n_passes += sum_by_group(is_outlier) > 0
            weight = np.where(is_outlier, 0, weight)
        n_kept = sum_by_group(weight)
        columns = [
            n_rows.astype(np.int64),
            n_kept.astype(np.int64),
            n_passes,
            sum_by_group(weight * price) / n_kept,
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_rows", "n_kept", "n_rounds", "avg_price"]
        )

    price_arrays = histogram.groupBy(*GROUP_KEYS).agg(
        sort_array(collect_list(struct("price", "weight"))).alias("prices")
    )
    return price_arrays.select(*GROUP_KEYS, clip("prices").alias("clipped")).select(
        *GROUP_KEYS, "clipped.*"
    )


def _clip_distributed(
    histogram: DataFrame, sigmas: float, max_passes: int
) -> DataFrame:
    """Apply sigma clipping using distributed aggregations.

    A group's retained prices always form one interval, so only its bounds are tracked between passes.
    """
    histogram = materialize(histogram)
    price = col("price")
    weight = col("weight")
    deviation = col("price") - col("mean")
    inlier_weight = when(price.between(col("low"), col("high")), weight)
    mean = F.sum(inlier_weight * price) / F.sum(inlier_weight)
    threshold = sigmas * sqrt(
        try_divide(
            F.sum(inlier_weight * deviation * deviation), F.sum(inlier_weight) - 1
        )
    )
    has_outliers = (
        F.max(when(inlier_weight.isNotNull(), F.abs(deviation))) > threshold
    ).eqNullSafe(True)

    bounds = histogram.groupBy(*GROUP_KEYS).agg(
        F.min(price).alias("low"), F.max(price).alias("high"), lit(0).alias("n_rounds")
    )
    for pass_no in range(1, max_passes + 1):
        means = (
            lookup_join(histogram, bounds, GROUP_KEYS)
            .groupBy(*bounds.columns)
            .agg(mean.alias("mean"))
        )
        new_bounds = (
            lookup_join(histogram, means, GROUP_KEYS)
            .groupBy(*means.columns)
            .agg(when(has_outliers, threshold).alias("reach"))
            .select(
                *GROUP_KEYS,
                greatest("low", col("mean") - col("reach")).alias("low"),
                least("high", col("mean") + col("reach")).alias("high"),
                (col("n_rounds") + col("reach").isNotNull().cast("int")).alias(
                    "n_rounds"
                ),
            )
        )
        bounds, metrics = materialize_with_metrics(
            new_bounds, most_passes=F.max("n_rounds")
        )
        if metrics["most_passes"] != pass_no:
            break
    return (
        lookup_join(histogram, bounds, GROUP_KEYS)
        .groupBy(*GROUP_KEYS, "n_rounds")
        .agg(
            F.sum(weight).alias("n_rows"),
            F.sum(inlier_weight).alias("n_kept"),
            mean.alias("avg_price"),
        )
    )
