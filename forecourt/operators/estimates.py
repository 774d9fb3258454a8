"""Low-cost estimates from sketches and samples, each with a known error bound."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    count_if,
    floor,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from forecourt.config import GROUP_KEYS
from forecourt.functions.times import day_of
from forecourt.operators.snapshots import usable_rows

_MERGE_FAN_IN = 512


def _merge_bucket() -> Column:
    """Assign input partitions to first-level merge buckets to limit the fan-in of any one task."""
    return floor(spark_partition_id() / _MERGE_FAN_IN).alias("lane")


def estimate_price_quantiles(listings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each group's 5th, 50th and 95th price percentiles, with a rank error of at most ``1 / accuracy``."""
    return (
        usable_rows(listings)
        .groupBy(*GROUP_KEYS)
        .agg(
            count("*").alias("n_rows"),
            percentile_approx("price", [0.05, 0.5, 0.95], accuracy).alias("prices"),
        )
        .select(
            *GROUP_KEYS,
            "n_rows",
            *(
                col("prices")[i].alias(name)
                for i, name in enumerate(("p05", "p50", "p95"))
            )
        )
    )


def estimate_distinct_listings(
    listings: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate the daily and cumulative distinct listing counts for each country.

    One HyperLogLog sketch is built per country and day, and the cumulative count comes from their union.
    The standard error at the default precision is 0.8%.
    """
    cumulative_window = Window.partitionBy("country").orderBy("upload_date")
    return (
        listings.filter(col("listing_id").isNotNull())
        .groupBy("country", day_of("uploaded_at").alias("upload_date"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("listing_id", precision_bits).alias("sketch"),
        )
        .withColumns(
            {
                "day_adverts": hll_sketch_estimate("sketch"),
                "total_adverts": hll_sketch_estimate(
                    hll_union_agg("sketch").over(cumulative_window)
                ),
            }
        )
        .drop("sketch")
    )


def find_frequent_combinations(
    listings: DataFrame,
    columns: Sequence[str] = (*GROUP_KEYS, "model"),
    min_share: float = 0.002,
) -> DataFrame:
    """Return the combinations of ``columns`` that make up at least ``min_share`` of all rows, with ``est_rows``.

    A fixed-size frequent-items sketch avoids shuffling the long tail. It is sized for an error below a
    quarter of ``min_share``, so there are no false negatives and nothing under half that share is returned.
    """
    n_tracked = math.ceil(16 / min_share)
    n_reported = math.ceil(2 / min_share)
    combination = to_json(struct(*columns))
    sketch = call_function("approx_top_k_accumulate", col("item"), lit(n_tracked))
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), lit(n_tracked))
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(n_reported))
    return (
        listings.select(_merge_bucket(), combination.alias("item"))
        .groupBy("lane")
        .agg(sketch.alias("sketch"), count("*").alias("n_rows"))
        # Group by a constant so that empty input produces no rows instead of an empty sketch.
        .groupBy(lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("n_rows").alias("n_rows"))
        .select("n_rows", inline(top_items))
        .filter(col("count") >= 0.75 * min_share * col("n_rows"))
        .select(
            from_json("item", listings.select(*columns).schema).alias("item"),
            col("count").alias("est_rows"),
        )
        .select("item.*", "est_rows")
    )


def sample_groups(
    listings: DataFrame, sample_size: int = 200, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` usable rows per group without replacement; smaller groups are returned in full.

    ``listings`` must be read directly from Parquet files. Rows are ranked by a hash of their file position,
    so duplicate rows are sampled independently and the sample is stable across task counts and retries.
    Each task emits only the ``sample_size`` rows with the lowest hashes per group.
    """
    metadata = listings.metadataColumn("_metadata")
    row_hash = xxhash64(
        lit(seed), metadata["file_name"], metadata["row_index"], "upload_id"
    )
    sample = usable_rows(listings).select("*", row_hash.alias("lot"), _merge_bucket())
    for partition_cols in ((*GROUP_KEYS, "lane"), GROUP_KEYS):
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy("lot"))
        sample = sample.withColumn("rank", rank).filter(col("rank") <= sample_size)
    return sample.select(*listings.columns)


def estimate_from_sample(listings: DataFrame, sample: DataFrame) -> DataFrame:
    """Return each group's exact usable row count, sample size and sample mean price."""
    population = usable_rows(listings).select(
        *GROUP_KEYS, lit(None).cast("double").alias("price")
    )
    return (
        population.unionByName(sample.select(*population.columns))
        .groupBy(*GROUP_KEYS)
        .agg(
            count_if(col("price").isNull()).alias("n_rows"),
            count("price").alias("n_sampled"),
            avg("price").alias("est_avg_price"),
        )
    )
