"""The main job: write the daily snapshot, compare it with the previous one, and send alerts."""

import logging
from contextlib import suppress
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, lit
from pyspark.sql.types import StructType

from forecourt.config import JobConfig
from forecourt.functions.times import date_array, day_of
from forecourt.operators.alerts import build_alert_digests
from forecourt.operators.backtest import replay_alerts
from forecourt.operators.changes import (
    find_alerts_between,
    compare_dates,
    is_significant,
)
from forecourt.operators.cumulative import RunSchedule, cumulative_snapshots
from forecourt.operators.snapshots import average_by
from forecourt.plans.discovery import ColumnStatsCache
from forecourt.plans.ingestion import register_landing_table
from forecourt.sinks.landing import LandingTable
from forecourt.sinks.outbox import DISCOVERY_ERROR, SUMMARY_ERROR, Outbox
from forecourt.sinks.summary import SummaryTable
from forecourt.sources.csv_files import LANDING_SCHEMA
from forecourt.sources.notifications import admission_decisions, admit_uploads
from forecourt.sources.uniform_csv import reader_options
from forecourt.sources.upload_folder import UploadFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """The result of a completed run. ``earlier_day`` is the previous snapshot date, or None for the first run."""

    summary: SummaryTable
    run_date: date
    earlier_day: date | None
    threshold_pct: float

    def changes(self) -> DataFrame:
        """Compare the stored snapshot with the previous one, adding ``pct_change`` and ``alerted``."""
        alerted = is_significant(self.threshold_pct).eqNullSafe(True)
        return compare_dates(
            self.summary.read(), self.run_date, self.earlier_day
        ).withColumn("alerted", alerted)

    def alerts(self) -> DataFrame:
        """Return only the changes that triggered an alert."""
        return find_alerts_between(
            self.summary.read(), self.run_date, self.earlier_day, self.threshold_pct
        )


@dataclass(frozen=True)
class NotificationResponse:
    """The response to a notification: ``skipped``, or ``ok`` with the referenced object and the run result."""

    status: str
    bucket: str | None = None
    key: str | None = None
    run: RunResult | None = None


def handle_notification(
    spark: SparkSession,
    payload: str | None,
    upload_folder: str,
    config: JobConfig,
    run_date: date,
    schema: StructType | None = LANDING_SCHEMA,
) -> NotificationResponse:
    """Handle an upload notification by processing the whole folder, regardless of which file it references.

    The run is skipped only if the first record refers to a non-CSV file. A missing or malformed payload triggers a run.
    """
    delivery = spark.sql(
        "SELECT 0 AS event_id, NULL AS received_at, string(:payload) AS payload",
        {"payload": payload},
    )
    notification = admission_decisions(delivery).first()
    if notification.decision == "skip":
        log.info("Skipped %s, which is not a CSV file", notification.object_key)
        return NotificationResponse("skipped")
    run = run_from_folder(spark, upload_folder, config, run_date, schema)
    return NotificationResponse("ok", notification.bucket, notification.object_key, run)


def run_from_folder(
    spark: SparkSession,
    upload_folder: str,
    config: JobConfig,
    run_date: date,
    schema: StructType | None = LANDING_SCHEMA,
) -> RunResult:
    """Run the job end to end, from CSV ingestion to alerting.

    Only new and modified files are parsed, and rows from overwritten or deleted files are removed. Files whose header
    does not match ``schema`` are rejected and reported. ``schema=None`` delegates to :func:`run_with_discovery`.
    """
    if schema is None:
        return run_with_discovery(
            spark, upload_folder, config, run_date, ColumnStatsCache(spark, config)
        )
    with Outbox(spark, config).reporting_failure(DISCOVERY_ERROR, run_date):
        LandingTable(spark, config).sync(
            UploadFolder(spark, upload_folder), run_date, schema
        )
    return run_once(spark, config, run_date)


def run_with_discovery(
    spark: SparkSession,
    upload_folder: str,
    config: JobConfig,
    run_date: date,
    stats_cache: ColumnStatsCache,
) -> RunResult:
    """Run the job end to end, inferring the schema through ``stats_cache`` and resolving columns by name.

    If discovery fails, the error is recorded in the outbox and the run falls back to the cached columns. If
    none are cached, there is no landing table and the run fails without writing a snapshot.
    """
    outbox = Outbox(spark, config)
    folder = UploadFolder(spark, upload_folder)
    with outbox.reporting_failure(DISCOVERY_ERROR, run_date):
        listing = folder.list_csv_files()
    with suppress(Exception), outbox.reporting_failure(DISCOVERY_ERROR, run_date):
        stats_cache.discover(folder, listing)
    if not (schema := stats_cache.schema(run_date)):
        raise LookupError(
            f"The landing table {config.landing_name} has no known columns"
        )
    with outbox.reporting_failure(SUMMARY_ERROR, run_date):
        LandingTable(spark, config).sync(
            folder, run_date, schema, by_name=True, listing=listing
        )
        if "price" not in schema.names:
            raise LookupError(f"The landing table {config.landing_name} has no price")
    return run_once(spark, config, run_date)


def run_in_place(
    spark: SparkSession,
    upload_folder: str,
    config: JobConfig,
    run_date: date,
    schema: StructType | None = None,
    **csv_options: str,
) -> RunResult:
    """Run the job with the upload folder registered as the landing table. All files must share one header.

    No data is copied. Files are read the same way as in :func:`~forecourt.sources.uniform_csv.read_landing`.
    """
    with Outbox(spark, config).reporting_failure(DISCOVERY_ERROR, run_date):
        register_landing_table(
            spark,
            config,
            upload_folder,
            schema,
            source="csv",
            **reader_options(schema, **csv_options),
        )
    return run_once(spark, config, run_date)


def run_once(spark: SparkSession, config: JobConfig, run_date: date) -> RunResult:
    """Run the job on the landing table already registered in the catalog."""
    if not spark.catalog.tableExists(config.landing_name):
        raise LookupError(f"The landing table {config.landing_name} does not exist")
    return run_on_listings(spark.table(config.landing_name), config, run_date)


def run_on_listings(
    listings: DataFrame, config: JobConfig, run_date: date
) -> RunResult:
    """Run the job on any DataFrame with ``make``, ``country`` and ``price`` columns."""
    with Outbox(listings.sparkSession, config).reporting_failure(
        SUMMARY_ERROR, run_date
    ):
        averages = average_by(listings)
    return publish_snapshot(averages, config, run_date)


def publish_snapshot(
    averages: DataFrame, config: JobConfig, run_date: date
) -> RunResult:
    """Write ``averages`` as the snapshot for ``run_date`` and update that date's alert digest.

    A rerun overwrites the day's snapshot and still compares against the previous snapshot date.
    Failures are recorded in the outbox and re-raised.
    """
    with Outbox(averages.sparkSession, config).reporting_failure(
        SUMMARY_ERROR, run_date
    ):
        summary = SummaryTable(averages.sparkSession, config)
        summary.overwrite(averages, run_date)
        previous_date = summary.previous_date(run_date)
        log.info(
            "Stored the snapshot of %s in %s; previous snapshot: %s",
            run_date,
            summary.name,
            previous_date,
        )
        send_digest(summary.read(), config, run_date, previous_date)
    return RunResult(summary, run_date, previous_date, config.threshold_pct)


def send_digest(
    summary: DataFrame, config: JobConfig, run_date: date, previous_date: date | None
) -> None:
    """Write the digest comparing two stored snapshots to the outbox, or remove it if there are no alerts."""
    alerts = find_alerts_between(summary, run_date, previous_date, config.threshold_pct)
    _write_digests_to_outbox(
        alerts.withColumn("run_date", lit(run_date)), config, [run_date]
    )


def send_digests(
    summary: DataFrame,
    config: JobConfig,
    run_dates: list[date],
    snapshot_dates: list[date],
) -> None:
    """Batch version of :func:`send_digest` that compares each date with its previous snapshot in a single pass."""
    if not run_dates:
        return
    first_date = min(run_dates)
    last_date = max(run_dates)
    start_date = max(
        (day for day in snapshot_dates if day < first_date), default=first_date
    )
    snapshots = summary.filter(col("ingest_date").between(start_date, last_date))
    alerts = replay_alerts(
        snapshots, config.threshold_pct, snapshot_dates
    ).withColumnRenamed("ingest_date", "run_date")
    _write_digests_to_outbox(
        alerts.filter(array_contains(date_array(run_dates), col("run_date"))),
        config,
        run_dates,
    )


def process_notification_backlog(
    deliveries: DataFrame, listings: DataFrame, config: JobConfig
) -> SummaryTable:
    """Process a notification backlog as if each accepted notification had triggered a run on arrival.

    Each day's last run overwrites the earlier ones, so only that run is computed, and all days share
    one scan of ``listings``. Reprocessing the same notifications is idempotent.
    """
    spark = listings.sparkSession
    last_runs = (
        admit_uploads(deliveries)
        .groupBy(day_of("received_at"))
        .agg(F.max("received_at").cast("string"))
    )
    schedule = RunSchedule(
        spark, [datetime.fromisoformat(cutoff) for _, cutoff in last_runs.collect()]
    )
    summary = SummaryTable(spark, config)
    if schedule.days:
        with Outbox(spark, config).reporting_failure(SUMMARY_ERROR, schedule.days[-1]):
            summary.replace_dates(cumulative_snapshots(listings, schedule))
            send_digests(summary.read(), config, schedule.days, summary.dates())
    return summary


def _write_digests_to_outbox(
    alerts: DataFrame, config: JobConfig, run_dates: list[date]
) -> None:
    digests = build_alert_digests(
        alerts, config.threshold_pct, config.subject_prefix, config.lines_per_message
    )
    Outbox(alerts.sparkSession, config).record_digests(digests, run_dates)
