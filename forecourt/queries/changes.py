"""The read-only steps from the landing table to an alert message, exposed as standalone queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forecourt.config import DEFAULT_THRESHOLD_PCT
from forecourt.operators import alerts, changes, snapshots
from forecourt.operators.calendar import build_comparison_calendar
from forecourt.queries.scenario import (
    END_OF_FEBRUARY,
    RUN_DATE,
    seed_summary_table,
    create_scratch_config,
)
from forecourt.sources.tables import read_table


def price_movers_preview(
    spark: SparkSession,
    data_dir: str,
    baseline_date: date = END_OF_FEBRUARY,
    threshold_pct: float = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Return groups whose average price changed by at least the threshold since the baseline date."""
    return changes.find_movers_since(
        read_table(spark, data_dir, "listings"), baseline_date, threshold_pct
    )


def avg_price_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average price per make and country over the entire landing table."""
    return snapshots.average_by(read_table(spark, data_dir, "listings"))


def daily_snapshot(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the snapshot for the run date without writing it."""
    return snapshots.daily_snapshot(read_table(spark, data_dir, "listings"), run_date)


def snapshot_scan(
    spark: SparkSession, data_dir: str, snapshot_date: date = END_OF_FEBRUARY
) -> DataFrame:
    """Read the stored snapshot for the given date."""
    return snapshots.read_snapshot(
        read_table(spark, data_dir, "price_summary"), snapshot_date
    )


def previous_snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each calendar date to its previous snapshot date, exposing gaps in the history."""
    return build_comparison_calendar(read_table(spark, data_dir, "price_summary"))


def snapshot_compare(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    baseline_date: date = END_OF_FEBRUARY,
) -> DataFrame:
    """Compare the snapshots for the run date and baseline date, reading only those partitions."""
    summary = seed_summary_table(spark, data_dir, create_scratch_config(spark))
    return changes.compare_dates(summary.read(), run_date, baseline_date)


def pct_change(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each group's percentage price change from the previous snapshot to the run date."""
    history = read_table(spark, data_dir, "price_summary")
    return changes.compare_dates(
        history, run_date, snapshots.previous_date(history, run_date)
    )


def threshold_filter(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    threshold_pct: float = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Return the run date's price changes that meet or exceed the threshold."""
    history = read_table(spark, data_dir, "price_summary")
    return changes.find_alerts_between(
        history, run_date, snapshots.previous_date(history, run_date), threshold_pct
    )


def alert_lines(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    threshold_pct: float = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Return the run date's alerts, each with a formatted message line."""
    return alerts.with_alert_line(
        threshold_filter(spark, data_dir, run_date, threshold_pct)
    )


def alert_digest(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    threshold_pct: float = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Build the alert digest for the run date without sending it."""
    alerts_df = threshold_filter(spark, data_dir, run_date, threshold_pct)
    return alerts.build_alert_digests(
        alerts_df.withColumn("run_date", lit(run_date)), threshold_pct
    )
