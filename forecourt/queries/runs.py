"""Queries that run the snapshot job end to end or execute its individual write steps."""

from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.config import DEFAULT_SUBJECT_PREFIX, DEFAULT_THRESHOLD_PCT
from forecourt.functions.times import timestamp_ntz_literal
from forecourt.operators.calendar import collect_distinct_days
from forecourt.operators.snapshots import average_by, daily_snapshot, previous_date
from forecourt.plans import snapshot_job
from forecourt.queries.scenario import (
    END_OF_FEBRUARY,
    RUN_DATE,
    register_listings,
    seed_summary_table,
    create_scratch_config,
)
from forecourt.sinks.outbox import Outbox
from forecourt.sinks.parquet import empty_frame
from forecourt.sinks.summary import SummaryTable
from forecourt.sources.tables import read_table
from forecourt.sources.upload_folder import UploadFolder
from forecourt.workspace import new_scratch_path

CLEARED_DATE = date(2024, 1, 18)
NEXT_RUN_DATE = RUN_DATE + timedelta(days=1)


def price_snapshot_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    threshold_pct: float = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Run the full job on the archived files and compare the new snapshot with the previous one."""
    config = create_scratch_config(spark, threshold_pct=threshold_pct)
    upload_dir = new_scratch_path(spark, "uploads")
    UploadFolder(spark, upload_dir).restore(read_table(spark, data_dir, "upload_files"))
    seed_summary_table(spark, data_dir, config)
    return snapshot_job.run_from_folder(spark, upload_dir, config, run_date).changes()


def first_run_bootstrap(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the job with no existing database or summary table and return the table it creates."""
    config = create_scratch_config(spark)
    register_listings(spark, data_dir, config)
    return snapshot_job.run_once(spark, config, run_date).summary.read()


def same_day_rerun(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the job at noon, rerun it after the day's last upload and return the final alerts."""
    config = create_scratch_config(spark)
    listings = read_table(spark, data_dir, "listings")
    seed_summary_table(spark, data_dir, config)
    noon = timestamp_ntz_literal(datetime.combine(run_date, time(12)))
    snapshot_job.run_on_listings(
        listings.filter(col("uploaded_at") < noon), config, run_date
    )
    return snapshot_job.run_on_listings(listings, config, run_date).alerts()


def upload_triggered_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the snapshot for each accepted notification's date and return the summary table."""
    events = read_table(spark, data_dir, "upload_events")
    listings = read_table(spark, data_dir, "listings")
    return snapshot_job.process_notification_backlog(
        events, listings, create_scratch_config(spark)
    ).read()


def summary_ctas(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Create the partitioned summary table from an initial snapshot and read it back."""
    summary = SummaryTable(spark, create_scratch_config(spark))
    summary.initialize(
        daily_snapshot(read_table(spark, data_dir, "listings"), run_date)
    )
    return summary.read()


def snapshot_append(
    spark: SparkSession, data_dir: str, run_date: date = NEXT_RUN_DATE
) -> DataFrame:
    """Append the next day's snapshot and return the updated history."""
    summary = seed_summary_table(spark, data_dir, create_scratch_config(spark))
    summary.append(daily_snapshot(read_table(spark, data_dir, "listings"), run_date))
    return summary.read()


def snapshot_overwrite(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    cleared_date: date = CLEARED_DATE,
) -> DataFrame:
    """Overwrite the ``run_date`` partition, clear the ``cleared_date`` partition and return the history."""
    summary = seed_summary_table(spark, data_dir, create_scratch_config(spark))
    averages = average_by(read_table(spark, data_dir, "listings"))
    summary.overwrite(averages, run_date)
    summary.overwrite(empty_frame(spark, averages.schema), cleared_date)
    return summary.read()


def price_change_alert(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    threshold_pct: float = DEFAULT_THRESHOLD_PCT,
    subject_prefix: str = DEFAULT_SUBJECT_PREFIX,
) -> DataFrame:
    """Write the run date's alert digest to the outbox and read it back."""
    config = create_scratch_config(
        spark, threshold_pct=threshold_pct, subject_prefix=subject_prefix
    )
    history = read_table(spark, data_dir, "price_summary")
    snapshot_job.send_digest(
        history, config, run_date, previous_date(history, run_date)
    )
    return Outbox(spark, config).read().select("run_date", "subject", "message")


def alert_outbox(
    spark: SparkSession,
    data_dir: str,
    rerun_after: date = END_OF_FEBRUARY,
    rerun_threshold_pct: float = 100.0,
) -> DataFrame:
    """Send digests for all dates, rerun those after ``rerun_after`` with a new threshold and return the outbox."""
    config = create_scratch_config(spark)
    history = read_table(spark, data_dir, "price_summary")
    run_dates = collect_distinct_days(history, "ingest_date")
    snapshot_job.send_digests(history, config, run_dates, run_dates)
    rerun_dates = [run_date for run_date in run_dates if run_date > rerun_after]
    snapshot_job.send_digests(
        history,
        replace(config, threshold_pct=rerun_threshold_pct),
        rerun_dates,
        run_dates,
    )
    return Outbox(spark, config).read().select("run_date", "kind", "subject")
