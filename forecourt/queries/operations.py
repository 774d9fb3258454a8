"""Operational monitoring queries for the snapshot job."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import monitoring
from forecourt.operators.write_log import match_notifications
from forecourt.queries.scenario import RUN_DATE
from forecourt.sources.notifications import extract_notified_objects
from forecourt.sources.tables import read_table


def silent_feeds(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find stale feeds that have been inactive for much longer than their typical upload interval."""
    return monitoring.find_stale_feeds(read_table(spark, data_dir, "uploads"), run_date)


def notification_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily latency between object writes and the notifications that trigger their runs."""
    notifications = extract_notified_objects(
        read_table(spark, data_dir, "upload_events")
    )
    return monitoring.summarize_notification_latency(
        match_notifications(read_table(spark, data_dir, "uploads"), notifications)
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect CSV header drift per feed, reporting when it occurred and which columns were added or dropped."""
    return monitoring.detect_header_drift(read_table(spark, data_dir, "upload_files"))


def feed_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's largest feed, its share of rows and the average price excluding it."""
    return monitoring.measure_feed_concentration(
        read_table(spark, data_dir, "listings"), read_table(spark, data_dir, "uploads")
    )


def snapshot_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute health metrics per snapshot date to identify where a repair or backfill is needed."""
    return monitoring.audit_snapshots(read_table(spark, data_dir, "price_summary"))
