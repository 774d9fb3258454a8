"""Queries that backtest, tune and explain the alert rule."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import alert_rules, backtest, explanations
from forecourt.operators.alerts import with_alert_line
from forecourt.sources.tables import read_table


def alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every alert line that the 10% rule would have sent over the full history."""
    return with_alert_line(
        backtest.replay_alerts(read_table(spark, data_dir, "price_summary"))
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts and messages that each candidate threshold would have produced."""
    return backtest.sweep_thresholds(read_table(spark, data_dir, "price_summary"))


def slow_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that drifted by 10% or more in a month without triggering the daily alert."""
    return alert_rules.detect_slow_drifts(read_table(spark, data_dir, "price_summary"))


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that remain after applying a one-week cooldown per group."""
    return alert_rules.apply_alert_cooldown(
        read_table(spark, data_dir, "price_summary")
    )


def alert_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each alert by whether the price reverted within a week."""
    return alert_rules.classify_alert_outcomes(
        read_table(spark, data_dir, "price_summary")
    )


def adaptive_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices outside their group's rolling z-score band."""
    return alert_rules.detect_band_breaches(
        read_table(spark, data_dir, "price_summary")
    )


def alert_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute large changes in a cumulative average to uploads, with the leave-one-out average for each."""
    return explanations.attribute_price_changes(read_table(spark, data_dir, "listings"))


def mix_shift_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly changes into a price effect and a model mix effect."""
    return explanations.decompose_price_and_mix(read_table(spark, data_dir, "listings"))


def price_shift_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test monthly price changes for statistical significance, given the variance and sample size."""
    return explanations.monthly_shift_tests(read_table(spark, data_dir, "listings"))
