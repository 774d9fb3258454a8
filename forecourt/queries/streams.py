"""Replay stored tables through the streaming jobs in batches. Each job stops after a batch and resumes for the next."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forecourt.queries.scenario import (
    END_OF_FEBRUARY,
    END_OF_JANUARY,
    RUN_DATE,
    split_by_arrival,
    create_scratch_config,
)
from forecourt.sinks.summary import SummaryTable
from forecourt.sources.tables import read_table
from forecourt.sources.upload_folder import UploadFolder
from forecourt.streaming.aggregates import (
    screen_uploads,
    track_admissions,
    track_daily_prices,
)
from forecourt.streaming.bursts import track_bursts
from forecourt.streaming.last_known import track_last_known_changes
from forecourt.streaming.notification_match import track_matches
from forecourt.streaming.replaced_files import track_current_files
from forecourt.streaming.runner import replay_as_stream
from forecourt.streaming.snapshot_refresh import refresh_on_arrival
from forecourt.workspace import new_scratch_path


def stream_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary after replaying three months of files into the upload folder in monthly batches."""
    config = create_scratch_config(spark)
    job_dir = new_scratch_path(spark, "stream")
    upload_folder = UploadFolder(spark, new_scratch_path(spark, "uploads"))
    run_dates = (END_OF_JANUARY, END_OF_FEBRUARY, RUN_DATE)
    batches = split_by_arrival(
        read_table(spark, data_dir, "upload_files"), "uploaded_at", run_dates[:-1]
    )
    for run_date, files_df in zip(run_dates, batches):
        upload_folder.restore(files_df)
        refresh_on_arrival(
            spark,
            upload_folder.location,
            config,
            job_dir,
            clock=lambda today=run_date: today,
        )
    return SummaryTable(spark, config).read()


def stream_upload_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether each notification triggers a run, deduplicating redeliveries."""
    return _replay_stream(
        read_table(spark, data_dir, "upload_events"), "received_at", track_admissions
    )


def stream_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily average prices by event time (``listed_at``), updating them as late rows arrive."""
    listings_df = read_table(spark, data_dir, "listings").select(
        "uploaded_at", "listed_at", "make", "country", "price"
    )
    return _replay_stream(listings_df, "uploaded_at", track_daily_prices)


def stream_upload_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each feed's CSV uploads into bursts."""
    return _replay_stream(
        read_table(spark, data_dir, "uploads"), "uploaded_at", track_bursts
    )


def stream_last_known_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each group's latest price with its previous known price."""
    return _replay_stream(
        read_table(spark, data_dir, "price_summary"),
        "ingest_date",
        track_last_known_changes,
    )


def stream_upload_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag uploads whose prices appear to be in the wrong unit."""
    summary_df = read_table(spark, data_dir, "price_summary")
    return _replay_stream(
        _read_listing_prices(spark, data_dir), "uploaded_at", screen_uploads, summary_df
    )


def stream_replaced_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average prices, retracting rows from superseded files."""
    uploads_df = read_table(spark, data_dir, "uploads")
    return _replay_stream(
        _read_listing_prices(spark, data_dir),
        "uploaded_at",
        track_current_files,
        uploads_df,
    )


def stream_notification_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each upload to its first notification received within an hour."""
    job_dir = new_scratch_path(spark, "stream")
    upload_batches = split_by_arrival(
        read_table(spark, data_dir, "uploads"), "uploaded_at"
    )
    event_batches = split_by_arrival(
        read_table(spark, data_dir, "upload_events"), "received_at"
    )
    for uploads_df, events_df in zip(upload_batches, event_batches):
        streams = replay_as_stream(uploads_df, f"{job_dir}/writes"), replay_as_stream(
            events_df, f"{job_dir}/deliveries"
        )
        matches_df = track_matches(*streams, job_dir)
    return matches_df


def _read_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings").select(
        "upload_id", "uploaded_at", "make", "country", "price"
    )


def _replay_stream(
    df: DataFrame,
    arrival_col: str,
    job: Callable[..., DataFrame],
    *static_dfs: DataFrame,
) -> DataFrame:
    job_dir = new_scratch_path(df.sparkSession, "stream")
    for batch_df in split_by_arrival(df, arrival_col):
        result_df = job(
            replay_as_stream(batch_df, f"{job_dir}/inbox"), *static_dfs, job_dir
        )
    return result_df
