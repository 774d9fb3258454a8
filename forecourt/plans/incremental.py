"""Tables maintained incrementally by merging new batches instead of rescanning the full history."""

from collections.abc import Iterator
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from forecourt.config import GROUP_KEYS
from forecourt.functions.times import timestamp_ntz_literal
from forecourt.operators.adverts import (
    ADVERT_SCHEMA,
    extract_advert_versions,
    get_latest_versions,
)
from forecourt.operators.calendar import collect_distinct_days
from forecourt.sinks.keyed_table import KeyedTable
from forecourt.workspace import held_on_disk

TOTALS_SCHEMA = "make string, country string, n_rows bigint, n_priced bigint, price_sum double, last_uploaded_at timestamp_ntz"


def monthly_batches(listings: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield a batch ID (e.g. ``2024-03``) and rows per upload month. The filter is pushed down to the Parquet scan."""
    for month in sorted(
        {day.replace(day=1) for day in collect_distinct_days(listings, "uploaded_at")}
    ):
        start = datetime.combine(month, time.min)
        end = (start + timedelta(days=31)).replace(day=1)
        in_month = (col("uploaded_at") >= timestamp_ntz_literal(start)) & (
            col("uploaded_at") < timestamp_ntz_literal(end)
        )
        yield f"{month:%Y-%m}", listings.filter(in_month)


class RunningTotals:
    """Per-group counts and sums for computing cumulative averages without rereading the source rows."""

    def __init__(self, spark: SparkSession, location: str):
        self._table = KeyedTable(spark, location, TOTALS_SCHEMA, GROUP_KEYS)

    def has_merged(self, batch_id: str) -> bool:
        """Return whether the batch has already been merged into the totals."""
        return self._table.has_merged(batch_id)

    def merge(self, batch_id: str, listings: DataFrame) -> bool:
        """Add a batch to the stored totals. Skip it and return False if it was already merged."""
        if self.has_merged(batch_id):
            return False
        increments = listings.select(
            *GROUP_KEYS,
            lit(1).alias("n_rows"),
            col("price").isNotNull().cast("int").alias("n_priced"),
            col("price").alias("price_sum"),
            col("uploaded_at").alias("last_uploaded_at"),
        )
        sums = (F.sum(name).alias(name) for name in ("n_rows", "n_priced", "price_sum"))
        grouped = self._table.read().unionByName(increments).groupBy(*GROUP_KEYS)
        self._table.replace(
            batch_id,
            grouped.agg(*sums, F.max("last_uploaded_at").alias("last_uploaded_at")),
        )
        return True

    def read(self) -> DataFrame:
        """Return each group's counts, mean price and latest upload time."""
        mean = try_divide("price_sum", "n_priced")
        return self._table.read().select(
            *GROUP_KEYS,
            "n_rows",
            "n_priced",
            mean.alias("avg_price"),
            "last_uploaded_at",
        )


class CurrentListings:
    """The latest version of each advert. Rows with a null ``listing_id`` are quarantined per batch."""

    def __init__(self, spark: SparkSession, location: str):
        self._table = KeyedTable(
            spark, f"{location}/adverts", ADVERT_SCHEMA, ["listing_id"]
        )
        self.set_aside_location = f"{location}/without_id"

    def merge(self, batch_id: str, listings: DataFrame) -> bool:
        """Upsert the batch's adverts without rewriting any others. Return False if it was already merged."""
        if self._table.has_merged(batch_id):
            return False
        with held_on_disk(listings):
            null_id_rows = listings.filter(col("listing_id").isNull())
            null_id_rows.write.mode("overwrite").parquet(
                f"{self.set_aside_location}/batch={batch_id}"
            )
            versions = extract_advert_versions(listings)
            existing_versions = self._table.read(
                matching=versions.select("listing_id").distinct()
            )
            self._table.upsert(
                batch_id, get_latest_versions(versions.unionByName(existing_versions))
            )
        return True

    def read(self) -> DataFrame:
        """Return one row per advert."""
        return self._table.read().select(
            "listing_id", "upload_id", "listed_at", *GROUP_KEYS, "price", "first_seen"
        )
