"""Jobs that backfill, rebuild, deduplicate and archive the snapshot history."""

from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array_contains,
    bit_xor,
    col,
    collect_set,
    count,
    isnull,
    when,
    xxhash64,
)

from forecourt.config import GROUP_KEYS
from forecourt.functions.times import date_array
from forecourt.operators.calendar import collect_distinct_days
from forecourt.operators.cumulative import (
    RunSchedule,
    cumulative_snapshots,
    snapshots_with_replacement,
)
from forecourt.operators.quality import deduplicate_summary
from forecourt.operators.series import weekly_bars
from forecourt.operators.write_log import find_overwritten_uploads
from forecourt.sinks.parquet import read_or_empty, write_partitioned
from forecourt.sinks.summary import SummaryTable
from forecourt.workspace import materialize_with_metrics


def backfill(summary: SummaryTable, listings: DataFrame) -> list[date]:
    """Backfill snapshots for dates that had uploads but no run, and return those dates."""
    missing_dates = sorted(
        set(collect_distinct_days(listings, "uploaded_at")) - set(summary.dates())
    )
    if missing_dates:
        summary.replace_dates(
            cumulative_snapshots(
                listings, RunSchedule.at_end_of(summary.spark, missing_dates)
            )
        )
    return missing_dates


def rebuild_history(
    listings: DataFrame, uploads: DataFrame, location: str
) -> DataFrame:
    """Write a new summary with the snapshot that a full rescan would have produced on each upload date.

    ``location`` must be unused. Once validated, it can serve as a job's ``summary_path``.
    """
    history = snapshots_with_replacement(listings, find_overwritten_uploads(uploads))
    write_partitioned(history, location, ["ingest_date"])
    return read_or_empty(listings.sparkSession, location, history.schema)


def repair_duplicates(summary: SummaryTable) -> DataFrame:
    """Deduplicate the summary by group and date, and return the groups that had duplicates.

    Only affected partitions are rewritten. They are read back to verify that they hold exactly the same groups.
    """
    has_duplicates = col("n_rows") > 1
    deduplicated, metrics = materialize_with_metrics(
        deduplicate_summary(summary.read()),
        days=collect_set(when(has_duplicates, col("ingest_date").cast("string"))),
    )
    is_affected = array_contains(
        date_array(map(date.fromisoformat, metrics["days"])), col("ingest_date")
    )
    if metrics["days"]:
        summary.replace_dates(
            deduplicated.filter(is_affected).withColumnRenamed(
                "kept_price", "avg_price"
            )
        )
        expected, actual = (
            _fingerprint(df.filter(is_affected))
            for df in (deduplicated, summary.read())
        )
        if actual != expected:
            raise RuntimeError(
                f"After the repair a group is missing or stored twice: {actual}, not {expected}"
            )
    return deduplicated.filter(has_duplicates)


def archive_weekly_bars(history: DataFrame, location: str) -> DataFrame:
    """Write weekly bars partitioned by ``week_start``, preserving older weeks that are no longer in ``history``."""
    bars = weekly_bars(history)
    write_partitioned(bars, location, ["week_start"], mode="overwrite")
    return read_or_empty(history.sparkSession, location, bars.schema)


def _fingerprint(df: DataFrame) -> Row:
    """Return the row count and a checksum of the group keys and dates, without shuffling the input rows."""
    keys = (*GROUP_KEYS, "ingest_date")
    checksum = bit_xor(xxhash64(*keys, *(isnull(key) for key in GROUP_KEYS)))
    return df.agg(count("*").alias("n_rows"), checksum.alias("checksum")).first()
