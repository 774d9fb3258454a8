"""Alternatives to the plain cumulative mean for aggregating prices by group."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import snapshots
from forecourt.operators.adverts import average_per_advert
from forecourt.operators.cleaning import compute_cleaned_averages
from forecourt.operators.outliers import sigma_clipped_averages
from forecourt.operators.quantiles import QUARTILES, exact_quantiles, price_histogram
from forecourt.sources.tables import read_table


def normalized_key_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute averages after normalizing the case, padding and Unicode form of the group keys."""
    return snapshots.average_by_normalized_keys(read_table(spark, data_dir, "listings"))


def deduplicated_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute averages over deduplicated adverts, alongside the raw averages biased by re-uploaded listings."""
    return average_per_advert(read_table(spark, data_dir, "listings"))


def robust_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's exact quartiles and trimmed mean, which drops 10% from each tail."""
    valid_listings = snapshots.usable_rows(read_table(spark, data_dir, "listings"))
    return exact_quantiles(price_histogram(valid_listings), QUARTILES, trim_one_in=10)


def sigma_clipped_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute averages after iteratively removing prices more than three standard deviations from the mean."""
    return sigma_clipped_averages(read_table(spark, data_dir, "listings"))


def cleaned_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute averages after applying all cleaning steps, with the number of rows removed by each step."""
    return compute_cleaned_averages(
        read_table(spark, data_dir, "listings"), read_table(spark, data_dir, "uploads")
    )


def trailing_window_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's averages over a trailing seven-day window of uploads."""
    return snapshots.trailing_averages(read_table(spark, data_dir, "listings"))


def price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts and prices into a cube by make, country and month, including all subtotals."""
    return snapshots.price_cube(read_table(spark, data_dir, "listings"))
