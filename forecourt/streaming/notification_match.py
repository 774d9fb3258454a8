"""Incrementally match a stream of writes with a stream of their notifications."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from forecourt.functions.times import day_of
from forecourt.operators.calendar import collect_distinct_days
from forecourt.operators.joins import lookup_join
from forecourt.operators.write_log import (
    MATCH_WITHIN_SECONDS,
    OBJECT_KEYS,
    match_notifications,
)
from forecourt.sinks.keyed_table import KeyedTable
from forecourt.sources.notifications import extract_notified_objects
from forecourt.streaming.runner import run_available_now, write_batch_to_log
from forecourt.workspace import materialize

SCHEMA = "upload_id bigint, uploaded_at timestamp_ntz, event_id bigint, received_at timestamp_ntz"


def track_matches(
    uploads: DataFrame,
    deliveries: DataFrame,
    job_folder: str,
    within_seconds: int = MATCH_WITHIN_SECONDS,
) -> DataFrame:
    """Match each write to its earliest notification in the window (nulls while unmatched) and return the table.

    Spark's stream-stream outer join needs watermarks, which drop late rows and delay unmatched ones.
    Here both streams are appended to one log, and each batch rematches only the writes it can affect:
    those for the same objects, within the match window of its days. The log is partitioned by day, so
    a very late row requires scanning only a few days.
    """
    table = KeyedTable(
        uploads.sparkSession, f"{job_folder}/table", SCHEMA, ["upload_id"]
    )

    def merge_batch(batch_df: DataFrame, batch: str) -> None:
        if table.has_merged(batch):
            return
        new_entries, log = write_batch_to_log(
            batch_df.withColumn("day", day_of("at")), f"{job_folder}/log", batch, "day"
        )
        if days := collect_distinct_days(new_entries, "day"):
            table.upsert(
                batch, _rematch_affected_writes(new_entries, log, days, within_seconds)
            )

    writes = uploads.select(*OBJECT_KEYS, col("uploaded_at").alias("at"), "upload_id")
    notifications = extract_notified_objects(deliveries).withColumnRenamed(
        "received_at", "at"
    )
    run_available_now(
        writes.unionByName(notifications, allowMissingColumns=True),
        job_folder,
        merge_batch,
    )
    return table.read()


def _rematch_affected_writes(
    new_entries: DataFrame, log: DataFrame, days: list[date], within_seconds: int
) -> DataFrame:
    """Match the writes that new entries on ``days`` can affect against all their candidate notifications."""
    window_days = math.ceil(timedelta(seconds=within_seconds) / timedelta(days=1))
    in_window = log.drop("batch").filter(
        _is_within_day_window(days, window_days, window_days)
    )
    candidates = materialize(
        lookup_join(
            in_window,
            new_entries.select(*OBJECT_KEYS).distinct(),
            OBJECT_KEYS,
            "left_semi",
        )
    )
    writes = candidates.filter(
        col("upload_id").isNotNull() & _is_within_day_window(days, window_days, 0)
    ).drop("event_id", "day")
    notifications = (
        candidates.filter(col("event_id").isNotNull())
        .withColumnRenamed("at", "received_at")
        .drop("day")
    )
    return match_notifications(
        writes.withColumnRenamed("at", "uploaded_at"), notifications, within_seconds
    )


def _is_within_day_window(
    days: list[date], days_before: int, days_after: int
) -> Column:
    return col("day").isin(
        {
            day + timedelta(offset)
            for day in days
            for offset in range(-days_before, days_after + 1)
        }
    )
