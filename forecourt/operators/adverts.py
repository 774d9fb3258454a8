"""Deduplication and price history for adverts, which feeds resend with every inventory upload."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from forecourt.config import GROUP_KEYS
from forecourt.functions.prices import is_finite, is_positive_finite
from forecourt.functions.times import time_slot
from forecourt.operators.joins import split_hot_keys

ADVERT_SCHEMA = (
    "listing_id bigint, listed_at timestamp_ntz, uploaded_at timestamp_ntz, upload_id bigint, "
    "price double, make string, country string, first_seen timestamp_ntz"
)

_VERSION_ORDER = ("listed_at", "uploaded_at", "upload_id", "price", "make", "country")
_SLOT_SECONDS = 3600


def extract_advert_versions(listings: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``listing_id``, projected to :data:`ADVERT_SCHEMA`."""
    with_id = listings.filter(col("listing_id").isNotNull())
    return with_id.select(
        "listing_id", *_VERSION_ORDER, col("uploaded_at").alias("first_seen")
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each advert's latest version and earliest ``first_seen`` timestamp.

    Versions are totally ordered, so merging the result with further versions is idempotent and
    order-independent.
    """
    return (
        versions.groupBy("listing_id")
        .agg(
            F.max(struct(*_VERSION_ORDER)).alias("newest"),
            F.min("first_seen").alias("first_seen"),
        )
        .select("listing_id", "newest.*", "first_seen")
    )


def average_per_advert(listings: DataFrame) -> DataFrame:
    """Compute each group's average price, both over all rows and deduplicated to each advert's latest price.

    Rows without a ``listing_id`` cannot be deduplicated, so each counts as a separate advert.
    """
    recency_key = struct("uploaded_at", "upload_id", -col("price"))
    adverts = (
        listings.filter(is_finite(col("price")))
        .groupBy("listing_id", *GROUP_KEYS)
        .agg(
            count("*").alias("n_rows"),
            F.sum("price").alias("price_sum"),
            max_by("price", recency_key).alias("price"),
        )
    )
    id_is_null = col("listing_id").isNull()
    n_adverts = F.sum(when(id_is_null, col("n_rows")).otherwise(1))
    return adverts.groupBy(*GROUP_KEYS).agg(
        F.sum("n_rows").alias("n_rows"),
        (F.sum("price_sum") / F.sum("n_rows")).alias("raw_avg_price"),
        n_adverts.alias("n_adverts"),
        (
            F.sum(when(id_is_null, col("price_sum")).otherwise(col("price")))
            / n_adverts
        ).alias("avg_price"),
    )


def find_price_changes(listings: DataFrame) -> DataFrame:
    """Return every change in an advert's price between consecutive uploads.

    Most adverts have few rows, which are shuffled once and sorted in a single partition. A placeholder
    id can appear in most uploads, so hot keys with too many rows for one task are bucketed by hour.
    """
    valid_df = listings.filter(
        col("listing_id").isNotNull() & is_positive_finite(col("price"))
    )
    cold_df, hot_df = split_hot_keys(
        valid_df.select("listing_id", "uploaded_at", "upload_id", "price"),
        ["listing_id"],
    )
    return _find_changes_unbucketed(cold_df).unionByName(_find_changes_by_hour(hot_df))


def _find_changes_unbucketed(df: DataFrame) -> DataFrame:
    """Find changes in each advert's minimum price per upload, so duplicate rows yield at most one change."""
    upload_window = Window.partitionBy("listing_id", "uploaded_at", "upload_id")
    id_window = Window.partitionBy("listing_id").orderBy("uploaded_at", "upload_id")
    return (
        df.repartition("listing_id")
        .withColumn("price", F.min("price").over(upload_window))
        .withColumns(
            {
                "prev_price": lag("price").over(id_window),
                "first_price": first("price").over(id_window),
            }
        )
        .filter(col("price") != col("prev_price"))
        .withColumn("change_no", row_number().over(id_window))
        .select(
            "listing_id",
            "change_no",
            "upload_id",
            "uploaded_at",
            "price",
            "prev_price",
            "first_price",
        )
    )


def _find_changes_by_hour(df: DataFrame) -> DataFrame:
    """Find changes within hourly buckets, carrying the last price and change count forward across buckets."""
    slot_window = Window.partitionBy("listing_id", "slot").orderBy(
        "uploaded_at", "upload_id"
    )
    price = col("price")
    candidate_changes = (
        df.groupBy("listing_id", "uploaded_at", "upload_id")
        .agg(F.min("price").alias("price"))
        # A non-nullable slot avoids an inferred null filter on the join below, so both sides reuse one shuffle.
        .withColumn("slot", coalesce(time_slot("uploaded_at", _SLOT_SECONDS), lit(0)))
        .withColumn("prev_price", lag("price").over(slot_window))
        .filter(~price.eqNullSafe(col("prev_price")))
        .withColumn("turn_no", row_number().over(slot_window) - 1)
    )
    id_window = Window.partitionBy("listing_id").orderBy("slot")
    changed_at_boundary = (
        (col("opening") != col("carried")).eqNullSafe(True).cast("int")
    )
    slot_stats = (
        candidate_changes.groupBy("listing_id", "slot")
        .agg(
            min_by("price", "turn_no").alias("opening"),
            max_by("price", "turn_no").alias("closing"),
            F.max("turn_no").alias("n_inside"),
        )
        .withColumns(
            {
                "carried": lag("closing").over(id_window),
                "first_price": first("opening").over(id_window),
            }
        )
        .withColumn("n_changes", changed_at_boundary + col("n_inside"))
        .filter(col("n_changes") > 0)
        .withColumn(
            "n_at_opening", F.sum("n_changes").over(id_window) - col("n_inside")
        )
    )
    return (
        candidate_changes.join(slot_stats, ["listing_id", "slot"])
        .select(
            "listing_id",
            (col("n_at_opening") + col("turn_no")).cast("int").alias("change_no"),
            "upload_id",
            "uploaded_at",
            "price",
            coalesce("prev_price", "carried").alias("prev_price"),
            "first_price",
        )
        .filter(price != col("prev_price"))
    )
