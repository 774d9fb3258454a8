"""The full cleaning pipeline, with counts of the rows rejected at each step."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from forecourt.config import GROUP_KEYS
from forecourt.functions.text import clean_key
from forecourt.operators.joins import lookup_join
from forecourt.operators.quality import assess_uploads
from forecourt.operators.quantiles import MEDIAN, exact_quantiles
from forecourt.operators.snapshots import is_usable
from forecourt.operators.write_log import find_overwritten_uploads
from forecourt.workspace import materialize

REJECTION_REASONS = ("replaced", "held_back", "unusable")


def compute_cleaned_averages(
    listings: DataFrame,
    uploads: DataFrame,
    outlier_factor: float = 5.0,
    min_listings: int = 20,
) -> DataFrame:
    """Compute the mean price of valid rows and the rejection counts per normalized make and country.

    A rejected row is counted under the first step that drops it, so these counts and ``n_kept`` sum to ``n_rows``:

    1. ``n_replaced``: its file was overwritten.
    2. ``n_held_back``: its upload fails the quality gate.
    3. ``n_unusable``: it lacks a key or a positive, finite price.
    4. ``n_resent``: it is superseded by a later record of the same listing.
    5. ``n_implausible``: its price is over ``outlier_factor`` times off a median of at least ``min_listings`` listings.
    """
    counts = materialize(
        _aggregate_listing_counts(
            _with_rejection_reason(_with_normalized_keys(listings), listings, uploads)
        )
    )
    histogram = counts.filter(col("fault").isNull()).select(
        *GROUP_KEYS, "price", "weight"
    )
    medians = exact_quantiles(histogram, MEDIAN, min_rows=min_listings).drop("n_rows")

    price = col("price")
    median = col("median_price")
    weight = col("weight")
    inlier_weight = when(
        (price > outlier_factor * median) | (outlier_factor * price < median), 0
    ).otherwise(weight)

    def count_by_reason(reason: str | None) -> Column:
        return F.sum(when(col("fault").eqNullSafe(reason), col("n_rows")).otherwise(0))

    return (
        lookup_join(counts, medians, GROUP_KEYS, "left")
        .groupBy(*GROUP_KEYS)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                count_by_reason(reason).alias(f"n_{reason}")
                for reason in REJECTION_REASONS
            ),
            (count_by_reason(None) - F.sum(weight)).alias("n_resent"),
            F.sum(weight - inlier_weight).alias("n_implausible"),
            F.sum(inlier_weight).alias("n_kept"),
            try_divide(F.sum(inlier_weight * price), F.sum(inlier_weight)).alias(
                "avg_price"
            ),
        )
    )


def _with_normalized_keys(listings: DataFrame) -> DataFrame:
    """Normalize each distinct key value once, then join the result back to the listings."""
    df = listings
    for key in GROUP_KEYS:
        key_mapping = (
            listings.select(key).distinct().withColumn("cleaned", clean_key(col(key)))
        )
        joined = lookup_join(df, key_mapping, [key], "left", skewed_like=listings)
        df = joined.drop(key).withColumnRenamed("cleaned", key)
    return df


def _with_rejection_reason(
    df: DataFrame, listings: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Add ``fault``: the first of :data:`REJECTION_REASONS` that applies, or null if none does."""
    overwritten = find_overwritten_uploads(uploads).select(
        "upload_id", lit(True).alias("is_replaced")
    )
    failed_quality = (
        assess_uploads(listings)
        .filter(~col("accepted"))
        .select("upload_id", lit(False).alias("is_replaced"))
    )
    rejected = (
        overwritten.unionByName(failed_quality)
        .groupBy("upload_id")
        .agg(bool_or("is_replaced").alias("is_replaced"))
    )
    reason = (
        when(col("is_replaced"), "replaced")
        .when(~col("is_replaced"), "held_back")
        .when(~is_usable().eqNullSafe(True), "unusable")
    )
    return lookup_join(
        df, rejected, ["upload_id"], "left", skewed_like=listings
    ).withColumn("fault", reason)


def _aggregate_listing_counts(df: DataFrame) -> DataFrame:
    """Count rows (``n_rows``) and deduplicated valid listings (``weight``) per group, ``fault`` and latest price."""
    is_valid = col("fault").isNull()
    price = when(is_valid, col("price"))
    listing_id = when(is_valid, col("listing_id"))
    latest_price = max_by(price, struct("uploaded_at", "upload_id", -price))
    weight = when(~is_valid, 0).when(col("advert").isNull(), col("n_rows")).otherwise(1)
    return (
        df.groupBy(
            listing_id.alias("advert"),
            *GROUP_KEYS,
            "fault",
            when(listing_id.isNull(), price),
        )
        .agg(count("*").alias("n_rows"), latest_price.alias("price"))
        .groupBy(*GROUP_KEYS, "fault", "price")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum(weight).alias("weight"))
    )
