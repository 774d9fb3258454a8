"""Analyze the object store's write log for overwritten files, upload bursts and missing notifications.

The log may be heavily skewed toward one object or feed, so nothing here sorts all writes for a key
in one task. Writes are pre-aggregated into short time slots, and only those aggregates are sorted.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    desc,
    explode,
    last,
    lead,
    struct,
    when,
)

from forecourt.functions.object_keys import feed_of, is_csv_key
from forecourt.functions.times import time_slot
from forecourt.operators.joins import lookup_join

OBJECT_KEYS = ("bucket", "object_key")
FEED_KEYS = ("bucket", "feed")

BURST_GAP_SECONDS = 300
MATCH_WITHIN_SECONDS = 3600


def find_overwritten_uploads(uploads: DataFrame) -> DataFrame:
    """The writes whose object was written again, with the day of that (``replaced_at``, at midnight).

    Writes order by time, then id. All but an object's last write of a day are replaced on that
    day, and the last one on the next day with a write.
    """
    writes = uploads.select(
        "upload_id",
        *OBJECT_KEYS,
        "uploaded_at",
        col("uploaded_at").cast("date").alias("day")
    )
    daily_writes = (
        writes.groupBy(*OBJECT_KEYS, "day")
        .agg(
            count("*").alias("n_writes"),
            F.max(struct("uploaded_at", "upload_id"))["upload_id"].alias("last_id"),
        )
        .withColumn(
            "next_day",
            lead("day").over(Window.partitionBy(*OBJECT_KEYS).orderBy("day")),
        )
        .filter((col("n_writes") > 1) | col("next_day").isNotNull())
    )
    replaced_on = when(col("upload_id") == col("last_id"), col("next_day")).otherwise(
        col("day")
    )
    return (
        lookup_join(writes, daily_writes, [*OBJECT_KEYS, "day"])
        .select("upload_id", replaced_on.cast("timestamp_ntz").alias("replaced_at"))
        .dropna()
    )


def reconcile_notifications(uploads: DataFrame, notifications: DataFrame) -> DataFrame:
    """Return the objects whose write count differs from their notification count."""
    events = notifications.select(*OBJECT_KEYS, "event_id").distinct()
    status = (
        when(col("n_events") == 0, "unannounced")
        .when(col("n_writes") == 0, "unknown_object")
        .otherwise("count_differs")
    )
    return (
        uploads.select(*OBJECT_KEYS, "upload_id")
        .unionByName(events, allowMissingColumns=True)
        .groupBy(*OBJECT_KEYS)
        .agg(count("upload_id").alias("n_writes"), count("event_id").alias("n_events"))
        .filter(col("n_writes") != col("n_events"))
        .withColumn("status", status)
    )


def match_notifications(
    writes: DataFrame,
    notifications: DataFrame,
    tolerance_seconds: int = MATCH_WITHIN_SECONDS,
) -> DataFrame:
    """Match each write to the earliest notification for its object within the next ``tolerance_seconds``.

    To avoid a range join, both inputs are unioned and windowed by object and time slot of that length.
    A match falls in the write's slot or the next, so each notification is exploded into two slots.
    """
    write_events = writes.select(
        *OBJECT_KEYS,
        col("uploaded_at").alias("at"),
        time_slot("uploaded_at", tolerance_seconds).alias("slot")
    )
    slot = time_slot("received_at", tolerance_seconds)
    notification_events = notifications.select(
        *OBJECT_KEYS,
        col("received_at").alias("at"),
        explode(array(slot - 1, slot)).alias("slot"),
        "event_id"
    )
    lookahead_window = Window.partitionBy(*OBJECT_KEYS, "slot").orderBy(desc("at"))
    next_notifications = (
        write_events.unionByName(notification_events, allowMissingColumns=True)
        .groupBy(*OBJECT_KEYS, "slot", "at")
        .agg(
            F.min("event_id").alias("delivered"),
            bool_or(col("event_id").isNull()).alias("written"),
        )
        .withColumns(
            {
                "event_id": last("delivered", ignorenulls=True).over(lookahead_window),
                "received_at": F.min(
                    when(col("delivered").isNotNull(), col("at"))
                ).over(lookahead_window),
            }
        )
        .filter(
            col("written")
            & (col("received_at") - col("at") <= timedelta(seconds=tolerance_seconds))
        )
        .select(*OBJECT_KEYS, col("at").alias("uploaded_at"), "event_id", "received_at")
    )
    matched = lookup_join(
        writes, next_notifications, [*OBJECT_KEYS, "uploaded_at"], "left"
    )
    return matched.select("upload_id", "uploaded_at", "event_id", "received_at")


def aggregate_partial_bursts(
    uploads: DataFrame, gap_seconds: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Aggregate CSV writes by feed and time slot of ``gap_seconds``. A slot never spans multiple bursts."""
    key = col("object_key")
    return (
        uploads.filter(is_csv_key(key))
        .groupBy(
            "bucket",
            feed_of(key).alias("feed"),
            time_slot("uploaded_at", gap_seconds).alias("slot"),
        )
        .agg(
            F.min("uploaded_at").alias("first_at"),
            F.max("uploaded_at").alias("last_at"),
            count("*").alias("n_files"),
            F.sum("size_bytes").alias("total_bytes"),
        )
        .drop("slot")
    )


def merge_bursts(
    partial_bursts: DataFrame, gap_seconds: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Sessionize each feed by merging partial bursts that overlap or are at most ``gap_seconds`` apart.

    Complete bursts are also valid input, so new writes can be merged into stored bursts.
    """
    feed_window = Window.partitionBy(*FEED_KEYS).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        feed_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_burst = col("first_at") - max_previous_end <= timedelta(seconds=gap_seconds)
    return (
        partial_bursts.withColumn(
            "opens_at", when(~is_same_burst.eqNullSafe(True), col("first_at"))
        )
        .withColumn("first_at", F.max("opens_at").over(feed_window))
        .groupBy(*FEED_KEYS, "first_at")
        .agg(
            F.max("last_at").alias("last_at"),
            F.sum("n_files").alias("n_files"),
            F.sum("total_bytes").alias("total_bytes"),
        )
    )
