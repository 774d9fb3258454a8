"""Data quality and cleaning queries for the landing table."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import adverts
from forecourt.operators.duplicates import find_similar_uploads
from forecourt.operators.outliers import find_price_outliers
from forecourt.operators.quality import profile_table
from forecourt.operators.spelling import cluster_makes
from forecourt.plans.incremental import CurrentListings, monthly_batches
from forecourt.plans.ingestion import apply_quality_gate
from forecourt.sources.tables import read_table
from forecourt.workspace import new_scratch_path


def landing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's null, distinct and blank counts and value lengths."""
    return profile_table(read_table(spark, data_dir, "listings"))


def upload_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject uploads with more than 25% invalid rows and return the quality result for every upload."""
    quality_results, _ = apply_quality_gate(
        read_table(spark, data_dir, "listings"), new_scratch_path(spark, "gated")
    )
    return quality_results


def listing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert listings into a table in monthly batches and return the latest version of each."""
    table = CurrentListings(spark, new_scratch_path(spark, "adverts"))
    for month, listings in monthly_batches(read_table(spark, data_dir, "listings")):
        table.merge(month, listings)
    return table.read()


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's price changes between successive uploads."""
    return adverts.find_price_changes(read_table(spark, data_dir, "listings"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows priced above five times or below one fifth of their group median, with their upload IDs."""
    return find_price_outliers(read_table(spark, data_dir, "listings"))


def near_duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of uploads whose listings have a Jaccard similarity of at least 80%."""
    return find_similar_uploads(read_table(spark, data_dir, "listings"))


def make_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling variant of a make to the most frequent spelling in its cluster."""
    return cluster_makes(read_table(spark, data_dir, "listings"))
