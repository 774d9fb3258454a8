"""Approximate queries that trade accuracy for speed within stated error bounds."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import estimates
from forecourt.sinks.parquet import read_or_empty
from forecourt.sources.tables import read_table
from forecourt.workspace import new_scratch_path


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles for each group using sketches."""
    return estimates.estimate_price_quantiles(read_table(spark, data_dir, "listings"))


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct listings contributing to each country's averages, by day."""
    return estimates.estimate_distinct_listings(read_table(spark, data_dir, "listings"))


def approx_heavy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent make, country and model combinations (heavy hitters) in the landing table."""
    return estimates.find_frequent_combinations(read_table(spark, data_dir, "listings"))


def sampled_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a reusable sample of 200 rows per group and estimate the snapshot from it."""
    listings = read_table(spark, data_dir, "listings")
    sample_path = new_scratch_path(spark, "sample")
    estimates.sample_groups(listings).write.parquet(sample_path)
    return estimates.estimate_from_sample(
        listings, read_or_empty(spark, sample_path, listings.schema)
    )
