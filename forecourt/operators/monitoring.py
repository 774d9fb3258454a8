"""Pipeline health checks for issues that distort the averages without any real price change."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    avg,
    col,
    count,
    count_if,
    datediff,
    lag,
    lit,
    median,
    sort_array,
    struct,
    try_divide,
    zeroifnull,
)

from forecourt.config import GROUP_KEYS
from forecourt.functions.object_keys import feed_of, is_csv_key
from forecourt.functions.times import day_of, seconds_between
from forecourt.operators.calendar import get_stored_dates, with_calendar
from forecourt.operators.joins import lookup_join
from forecourt.operators.snapshots import is_usable, usable_rows
from forecourt.operators.write_log import FEED_KEYS
from forecourt.sources.csv_files import with_header
from forecourt.workspace import materialize


def find_stale_feeds(
    uploads: DataFrame, today: date, gap_factor: float = 3.0, min_active_days: int = 4
) -> DataFrame:
    """Find feeds inactive, as of ``today``, for over ``gap_factor`` times their median gap between upload days.

    A stopped feed raises no alert by itself, because its old prices remain in the cumulative averages.
    """
    gap = datediff(
        "day", lag("day").over(Window.partitionBy(*FEED_KEYS).orderBy("day"))
    )
    key = col("object_key")
    return (
        uploads.filter(is_csv_key(key) & (day_of("uploaded_at") <= today))
        .select(
            "bucket", feed_of(key).alias("feed"), day_of("uploaded_at").alias("day")
        )
        .distinct()
        .withColumn("gap", gap)
        .groupBy(*FEED_KEYS)
        .agg(
            count("*").alias("n_days"),
            F.max("day").alias("last_day"),
            median("gap").alias("usual_gap_days"),
        )
        .withColumn("silent_days", datediff(lit(today), "last_day"))
        .filter(
            (col("n_days") >= min_active_days)
            & (col("silent_days") > gap_factor * col("usual_gap_days"))
        )
    )


def summarize_notification_latency(
    matches: DataFrame, threshold_seconds: int = 60
) -> DataFrame:
    """Count writes with on-time, late and missing notifications per upload date, with mean and maximum delay."""
    delay = seconds_between("uploaded_at", "received_at")
    return matches.groupBy(day_of("uploaded_at").alias("upload_date")).agg(
        count("*").alias("n_writes"),
        count_if(delay <= threshold_seconds).alias("n_prompt"),
        count_if(delay > threshold_seconds).alias("n_slow"),
        count_if(delay.isNull()).alias("n_unmatched"),
        avg(delay).alias("avg_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Find headers that differ from their feed's most frequent one, with the changes and first and last use.

    Column names are comma-separated. If ``added`` and ``dropped`` are both empty, columns were reordered or duplicated.
    """
    key = col("object_key")
    header_stats = materialize(
        with_header(files.filter(is_csv_key(key)))
        .groupBy(feed_of(key).alias("feed"), "header")
        .agg(
            count("*").alias("n_files"),
            F.min("uploaded_at").alias("first_at"),
            F.max("uploaded_at").alias("last_at"),
        )
        .filter(col("header").isNotNull())
    )
    most_frequent = F.min(struct(-col("n_files"), "first_at", "header"))["header"]
    return (
        lookup_join(
            header_stats,
            header_stats.groupBy("feed").agg(most_frequent.alias("usual")),
            ["feed"],
        )
        .filter(col("header") != col("usual"))
        .select(
            "feed",
            array_join("header", ",").alias("header"),
            array_join(sort_array(array_except("header", "usual")), ",").alias("added"),
            array_join(sort_array(array_except("usual", "header")), ",").alias(
                "dropped"
            ),
            "n_files",
            "first_at",
            "last_at",
        )
    )


def measure_feed_concentration(
    listings: DataFrame, uploads: DataFrame, min_rows: int = 20
) -> DataFrame:
    """Compute the largest feed's share of each group's rows, and the average price with and without that feed.

    Uploads missing from the write log are treated as a single feed with an empty name.
    """
    feeds = uploads.select("upload_id", feed_of(col("object_key")).alias("feed"))
    feed_totals = (
        lookup_join(
            usable_rows(listings).select("upload_id", *GROUP_KEYS, "price"),
            feeds,
            ["upload_id"],
            "left",
        )
        .fillna({"feed": ""})
        .groupBy(*GROUP_KEYS, "feed")
        .agg(count("*").alias("n_rows"), F.sum("price").alias("price_sum"))
    )
    n_rows = F.sum("n_rows")
    price_sum = F.sum("price_sum")
    top_feed = F.min(struct(-col("n_rows"), "feed", "n_rows", "price_sum"))
    return (
        feed_totals.groupBy(*GROUP_KEYS)
        .agg(
            n_rows.alias("n_rows"),
            count("*").alias("n_feeds"),
            top_feed["feed"].alias("top_feed"),
            (top_feed["n_rows"] / n_rows).alias("top_share"),
            (price_sum / n_rows).alias("avg_price"),
            try_divide(
                price_sum - top_feed["price_sum"], n_rows - top_feed["n_rows"]
            ).alias("avg_without_top"),
        )
        .filter(col("n_rows") >= min_rows)
    )


def audit_snapshots(summary: DataFrame) -> DataFrame:
    """Count groups, duplicate rows, groups with no usable price, and preceding missed days per snapshot date."""
    group_stats = summary.groupBy("ingest_date", *GROUP_KEYS).agg(
        count("*").alias("n_rows"), count_if(is_usable("avg_price")).alias("n_usable")
    )
    date_stats = group_stats.groupBy("ingest_date").agg(
        count("*").alias("n_groups"),
        F.sum(col("n_rows") - 1).alias("n_surplus_rows"),
        count_if(col("n_usable") == 0).alias("n_unusable_groups"),
    )
    days_missed = zeroifnull(datediff("ingest_date", "prev_day") - 1)
    return with_calendar(
        date_stats,
        get_stored_dates(summary).withColumn("days_missed", days_missed),
        "days_missed",
    )
