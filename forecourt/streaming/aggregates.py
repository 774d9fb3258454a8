"""Streaming jobs that maintain running aggregates. Each returns its stored table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, min_by

from forecourt.config import GROUP_KEYS
from forecourt.functions.times import day_of
from forecourt.operators.joins import lookup_join
from forecourt.operators.series import price_levels
from forecourt.operators.snapshots import previous_date, usable_rows
from forecourt.sinks.keyed_table import KeyedTable
from forecourt.sources.notifications import admission_decisions
from forecourt.streaming.runner import run_available_now, upsert_streaming_aggregate
from forecourt.workspace import materialize

_VERDICT_SCHEMA = (
    "upload_id bigint, n_matched bigint, n_high bigint, n_low bigint, suspect boolean"
)


def track_daily_prices(
    listings: DataFrame, job_folder: str, late_after_hours: int = 24
) -> DataFrame:
    """Maintain average prices per group and ``listed_at`` date. Late rows update the date they were listed on."""
    is_late = col("uploaded_at") - col("listed_at") > timedelta(hours=late_after_hours)
    daily_prices = (
        usable_rows(listings)
        .filter(col("listed_at").isNotNull())
        .groupBy(day_of("listed_at").alias("price_date"), *GROUP_KEYS)
        .agg(
            count("*").alias("n_rows"),
            count_if(is_late).alias("n_late"),
            avg("price").alias("avg_price"),
        )
    )
    return upsert_streaming_aggregate(
        daily_prices, ["price_date", *GROUP_KEYS], job_folder
    )


def track_admissions(deliveries: DataFrame, job_folder: str) -> DataFrame:
    """Deduplicate notifications, keeping the admission decision from the earliest delivery of each."""
    notifications = (
        admission_decisions(deliveries)
        .groupBy("event_id")
        .agg(
            F.min("received_at").alias("first_received_at"),
            count("*").alias("n_deliveries"),
            min_by("decision", "received_at").alias("decision"),
        )
    )
    return upsert_streaming_aggregate(notifications, ["event_id"], job_folder)


def screen_uploads(
    listings: DataFrame,
    summary: DataFrame,
    job_folder: str,
    factor: float = 4.0,
    min_rows: int = 5,
) -> DataFrame:
    """Flag likely unit errors: uploads with most prices over ``factor`` times above or below the latest snapshot.

    The snapshot is joined per batch, so if it is too large to broadcast, only that batch's hot keys are salted.
    """
    table = KeyedTable(
        listings.sparkSession, f"{job_folder}/table", _VERDICT_SCHEMA, ["upload_id"]
    )
    latest = summary.filter(col("ingest_date") == lit(previous_date(summary, date.max)))
    price = col("price")
    avg_price = col("avg_price")
    conditions = {
        "n_matched": lit(True),
        "n_high": price > factor * avg_price,
        "n_low": factor * price < avg_price,
    }
    mostly_outliers = 2 * (col("n_high") + col("n_low")) > col("n_matched")

    def merge_batch(batch_df: DataFrame, batch: str) -> None:
        if table.has_merged(batch):
            return
        matched = lookup_join(
            usable_rows(batch_df), price_levels(latest).drop("ingest_date"), GROUP_KEYS
        )
        deltas = materialize(
            matched.groupBy("upload_id").agg(
                *(count_if(conditions[name]).alias(name) for name in conditions)
            )
        )
        existing = table.read(matching=deltas.select("upload_id")).drop("suspect")
        counts = (
            deltas.unionByName(existing)
            .groupBy("upload_id")
            .agg(*(F.sum(name).alias(name) for name in conditions))
        )
        table.upsert(
            batch,
            counts.withColumn(
                "suspect", (col("n_matched") >= min_rows) & mostly_outliers
            ),
        )

    run_available_now(listings, job_folder, merge_batch)
    return table.read()
