"""Queries on upload notifications."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.write_log import reconcile_notifications
from forecourt.sources.notifications import (
    admit_uploads,
    extract_notified_objects,
    decode_upload_events,
)
from forecourt.sources.tables import read_table


def upload_event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the bucket and decoded object key from each event record; malformed payloads yield nulls."""
    return decode_upload_events(read_table(spark, data_dir, "upload_events"))


def csv_upload_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that trigger a run: CSV uploads and direct invocations."""
    return admit_uploads(read_table(spark, data_dir, "upload_events"))


def notification_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects whose write and notification counts differ, including those missing from either side."""
    notifications = extract_notified_objects(
        read_table(spark, data_dir, "upload_events")
    )
    return reconcile_notifications(
        read_table(spark, data_dir, "uploads"), notifications
    )
