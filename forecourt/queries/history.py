"""Queries that repair, rebuild or transform the snapshot history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.operators import series
from forecourt.plans import maintenance
from forecourt.queries.scenario import seed_summary_table, create_scratch_config
from forecourt.sources.tables import read_table
from forecourt.workspace import new_scratch_path


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill dates with no successful run and return the added snapshots."""
    summary = seed_summary_table(spark, data_dir, create_scratch_config(spark))
    backfilled_dates = maintenance.backfill(
        summary, read_table(spark, data_dir, "listings")
    )
    return summary.read().filter(col("ingest_date").isin(backfilled_dates))


def replaced_file_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily history rebuilt so that a file written again replaces its earlier rows."""
    listings = read_table(spark, data_dir, "listings")
    uploads = read_table(spark, data_dir, "uploads")
    return maintenance.rebuild_history(
        listings, uploads, new_scratch_path(spark, "rebuilt")
    )


def summary_duplicate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate date partitions with multiple rows for a group and return the affected groups."""
    return maintenance.repair_duplicates(
        seed_summary_table(spark, data_dir, create_scratch_config(spark))
    )


def weekly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the history into weekly open-high-low-close (OHLC) bars and write them to a table."""
    return maintenance.archive_weekly_bars(
        read_table(spark, data_dir, "price_summary"), new_scratch_path(spark, "weeks")
    )


def price_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval of each price for each group."""
    return series.validity_intervals(read_table(spark, data_dir, "price_summary"))


def group_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect groups that appear, disappear or reappear; price alerts do not cover these events."""
    return series.detect_group_churn(read_table(spark, data_dir, "price_summary"))
