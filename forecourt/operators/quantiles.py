"""Exact quantiles and trimmed means of positive prices, without sorting a whole group in one task.

Prices are counted by value and binned into narrow bands on a logarithmic scale. Each group has
few bands, and a cumulative count over them gives each band's starting rank. Bands are then sorted
independently, and only if they contribute to a result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log2,
    when,
)

from forecourt.config import GROUP_KEYS

MEDIAN = {"median_price": 0.5}
QUARTILES = {"p25": 0.25, "median_price": 0.5, "p75": 0.75}

_BANDS_PER_DOUBLING = 64


def price_histogram(df: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Return the distinct prices of each group, with their row counts as ``weight``."""
    return df.groupBy(*keys, "price").agg(count("*").alias("weight"))


def exact_quantiles(
    histogram: DataFrame,
    quantiles: Mapping[str, float],
    keys: Sequence[str] = GROUP_KEYS,
    min_rows: int = 1,
    trim_one_in: int | None = None,
) -> DataFrame:
    """Compute ``n_rows`` and one column per entry in ``quantiles`` for each group with at least ``min_rows`` rows.

    Quantile q lies at position ``q * (n - 1)`` of the sorted prices, interpolated linearly. With
    ``trim_one_in=10``, ``trimmed_mean`` is the mean after dropping ``n // 10`` prices from each tail.
    ``histogram`` must be a :func:`price_histogram` with non-null keys and positive, finite prices.
    """
    weight = col("weight")
    positions = {name: (col("n_rows") - 1) * q for name, q in quantiles.items()}
    agg_exprs = [
        _value_at(position).alias(name) for name, position in positions.items()
    ]

    # A non-nullable band adds no null filter to the join, so both sides reuse one shuffle of the histogram.
    band = coalesce(floor(log2("price") * _BANDS_PER_DOUBLING), lit(0))
    histogram = histogram.withColumn("band", band)
    group_window = Window.partitionBy(*keys)
    bands = (
        histogram.groupBy(*keys, "band")
        .agg(F.sum(weight).alias("weight"))
        .withColumn(
            "first_rank", F.sum(weight).over(group_window.orderBy("band")) - weight
        )
        .withColumn("n_rows", F.sum(weight).over(group_window))
        .filter(col("n_rows") >= min_rows)
    )
    if trim_one_in:
        agg_exprs.append(
            _trimmed_mean(floor(col("n_rows") / trim_one_in)).alias("trimmed_mean")
        )
    else:
        ranks = (
            rank
            for position in positions.values()
            for rank in (floor(position), ceil(position))
        )
        bands = bands.filter(greatest(*map(_contains_rank, ranks)))

    band_window = Window.partitionBy(*keys, "band").orderBy("price")
    return (
        histogram.join(bands.drop("weight"), [*keys, "band"])
        .withColumn(
            "first_rank", col("first_rank") + F.sum(weight).over(band_window) - weight
        )
        .groupBy(*keys, "n_rows")
        .agg(*agg_exprs)
    )


def _contains_rank(rank: Column) -> Column:
    """Check whether ``rank`` falls in a band's or value's range, ``[first_rank, first_rank + weight)``."""
    return (col("first_rank") <= rank) & (rank < col("first_rank") + col("weight"))


def _value_at(position: Column) -> Column:
    lower, upper = (
        F.max(when(_contains_rank(rank), col("price")))
        for rank in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * (position - floor(position))


def _trimmed_mean(n_trimmed: Column) -> Column:
    end_rank = least(col("first_rank") + col("weight"), col("n_rows") - n_trimmed)
    n_kept = greatest(end_rank - greatest("first_rank", n_trimmed), lit(0))
    return F.sum(n_kept * col("price")) / F.sum(n_kept)
