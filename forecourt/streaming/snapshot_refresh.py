"""Refresh the snapshot incrementally as CSV files arrive, reading each file once."""

import math
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt import filesystem
from forecourt.config import JobConfig
from forecourt.plans.incremental import RunningTotals
from forecourt.plans.ingestion import load_files
from forecourt.plans.snapshot_job import publish_snapshot
from forecourt.sinks.keyed_table import KeyedTable
from forecourt.sinks.outbox import DISCOVERY_ERROR, SUMMARY_ERROR, Outbox
from forecourt.sources.upload_folder import FILE_SCHEMA, FileListing, UploadFolder
from forecourt.streaming.runner import run_available_now

DEFAULT_BATCH_BYTES = 256 << 30


def refresh_on_arrival(
    spark: SparkSession,
    upload_folder: str,
    config: JobConfig,
    job_folder: str,
    clock: Callable[[], date] = date.today,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> None:
    """Merge the folder's new files into the running totals, then store the snapshot, compare and alert.

    A backlog is processed in batches of about ``batch_bytes`` to limit the work lost on failure. ``clock`` supplies
    the run date for each batch. A batch without records publishes no snapshot. Each batch's records, and its
    rejected or missing files, are recorded under ``job_folder``. Each path is read once: if files get overwritten,
    use :func:`~forecourt.plans.snapshot_job.run_from_folder`.
    """
    folder = UploadFolder(spark, upload_folder)
    journal_path = f"{job_folder}/journal"
    totals = RunningTotals(spark, f"{job_folder}/totals")
    outbox = Outbox(spark, config)
    processed = KeyedTable(spark, f"{job_folder}/done", "path string", ["path"])

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        if processed.has_merged(batch):
            return
        # Files still pending when the job stopped are journaled again on restart, so skip those already processed.
        run_date = clock()
        files = batch_df.join(processed.read(), "path", "left_anti")
        with outbox.reporting_failure(SUMMARY_ERROR, run_date):
            if not totals.has_merged(batch):
                loaded = load_files(
                    folder.read(folder.list_again(files)),
                    f"{job_folder}/landed/{batch}",
                )
                batch_df = batch_df.join(
                    loaded.rejected.filter("reason = 'missing'"),
                    "upload_id",
                    "left_anti",
                )
                if not loaded.accepted.isEmpty():
                    totals.merge(batch, loaded.accepted)
        if totals.has_merged(batch):
            publish_snapshot(totals.read(), config, run_date)
        processed.upsert(batch, batch_df.select("path"))

    with outbox.reporting_failure(DISCOVERY_ERROR, clock()):
        pending = FileListing.of(
            folder.list_csv_files().files.join(processed.read(), "path", "left_anti")
        )
        filesystem.ensure_directory(spark, journal_path)
        if n_batches := math.ceil(pending.cost_bytes / batch_bytes):
            pending.files.repartition(n_batches).write.mode("append").parquet(
                journal_path
            )
    run_available_now(
        spark.readStream.schema(FILE_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(journal_path),
        job_folder,
        process_batch,
    )
