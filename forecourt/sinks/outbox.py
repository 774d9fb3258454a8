"""An outbox of messages awaiting delivery, with at most one current entry per run date and kind."""

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from forecourt import filesystem
from forecourt.config import JobConfig
from forecourt.functions.times import date_array
from forecourt.sinks.parquet import empty_frame, read_or_empty, write_partitioned
from forecourt.workspace import materialize

log = logging.getLogger(__name__)

SCHEMA = "subject string, message string, run_date date, kind string"

TREND = "trend"
DISCOVERY_ERROR = "discovery_error"
SUMMARY_ERROR = "summary_error"

_NOTICE_TITLES = {
    DISCOVERY_ERROR: "Schema Discovery Error",
    SUMMARY_ERROR: "Summary Build Error",
}


class Outbox:
    """A Parquet table partitioned by ``run_date`` and ``kind``, consumed by an external delivery system.

    A retracted entry is overwritten by a tombstone (a row with a null subject), so one write can replace some
    dates and retract others. Every message is also logged. If no location is configured, messages are only logged.
    """

    def __init__(self, spark: SparkSession, config: JobConfig):
        self.spark = spark
        self.location = config.outbox_path
        self.subject_prefix = config.subject_prefix

    def read(self) -> DataFrame:
        """Return the current messages, excluding tombstones."""
        if not self.location:
            return empty_frame(self.spark, SCHEMA)
        return read_or_empty(self.spark, self.location, SCHEMA).filter(
            col("subject").isNotNull()
        )

    def record_digests(self, digests_df: DataFrame, run_dates: Iterable[date]) -> None:
        """Store the digests for ``run_dates``, retracting the old digest for any date without a new one."""
        existing_dates = self._dates_with(TREND).intersection(run_dates)
        if existing_dates:
            reruns_df = self.spark.range(1).select(
                explode(date_array(existing_dates)).alias("run_date")
            )
            digests_df = digests_df.join(reruns_df, "run_date", "full")
        self._replace(
            digests_df.select(
                "subject", "message", "run_date", lit(TREND).alias("kind")
            )
        )

    def record_failure(self, kind: str, run_date: date, error: Exception | str) -> None:
        """Store a failure notification with the error message. Later digests do not overwrite it."""
        values = {
            "subject": f"[{self.subject_prefix}] {_NOTICE_TITLES[kind]}",
            "message": str(error),
            "run_date": run_date,
            "kind": kind,
        }
        self._replace(
            self.spark.range(1).select(
                *(lit(value).alias(name) for name, value in values.items())
            )
        )

    @contextmanager
    def reporting_failure(self, kind: str, run_date: date) -> Iterator[None]:
        """Record a notification if the block raises, then re-raise the original error even if recording fails."""
        try:
            yield
        except Exception as error:
            try:
                self.record_failure(kind, run_date, error)
            except Exception:
                log.exception("Could not store the %s notice for %s", kind, run_date)
            raise

    def _dates_with(self, kind: str) -> set[date]:
        partition_dirs = (
            filesystem.list_subdirs_containing(
                self.spark, self.location, f"kind={kind}"
            )
            if self.location
            else []
        )
        return {
            date.fromisoformat(name.partition("=")[2])
            for name in partition_dirs
            if name.startswith("run_date=")
        }

    def _replace(self, entries_df: DataFrame) -> None:
        level = logging.INFO if self.location else logging.WARNING
        if self.location:
            entries_df = (
                materialize(entries_df) if log.isEnabledFor(level) else entries_df
            )
            write_partitioned(
                entries_df, self.location, ["run_date", "kind"], mode="overwrite"
            )
        if log.isEnabledFor(level):
            for entry in entries_df.dropna(subset="subject").toLocalIterator():
                log.log(level, "%s\n%s", entry.subject, entry.message)
