"""Compare snapshots and detect the price changes that trigger alerts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, when

from forecourt.config import DEFAULT_THRESHOLD_PCT, GROUP_KEYS
from forecourt.functions.prices import is_significant_change, percent_change
from forecourt.functions.times import day_of
from forecourt.operators.joins import skew_aware_join
from forecourt.operators.snapshots import read_snapshot


def compare_snapshots(
    current: DataFrame,
    previous: DataFrame,
    keys: Sequence[str] = GROUP_KEYS,
    how: str = "full",
) -> DataFrame:
    """Join two snapshots on ``keys``, keeping added and removed groups by default.

    Null join keys never match, so such a group appears once per side. Unmatched rows cannot trigger
    an alert, so pass ``how="inner"`` when only alerts are needed.
    """
    baseline = previous.select(*keys, col("avg_price").alias("prev_avg_price"))
    return skew_aware_join(current.select(*keys, "avg_price"), baseline, keys, how)


def with_pct_change(df: DataFrame) -> DataFrame:
    """Add ``pct_change``, which is null for an added or removed group and for a zero baseline."""
    return df.withColumn(
        "pct_change", percent_change(col("avg_price"), col("prev_avg_price"))
    )


def compare_dates(
    summary: DataFrame, day: date, baseline_day: date | None, how: str = "full"
) -> DataFrame:
    """Return the price changes between two snapshot dates. The result is empty if ``baseline_day`` is None."""
    current = read_snapshot(summary, day if baseline_day else None)
    return with_pct_change(
        compare_snapshots(current, read_snapshot(summary, baseline_day), how=how)
    )


def is_significant(threshold_pct: float = DEFAULT_THRESHOLD_PCT) -> Column:
    """Check whether the rounded change reaches the threshold (9.996% alerts at 10); null if the change is null."""
    return is_significant_change(col("avg_price"), col("prev_avg_price"), threshold_pct)


def filter_significant_changes(
    changes: DataFrame, threshold_pct: float = DEFAULT_THRESHOLD_PCT
) -> DataFrame:
    """Keep price increases and decreases of at least ``threshold_pct``."""
    return changes.filter(is_significant(threshold_pct))


def find_alerts_between(
    summary: DataFrame,
    day: date,
    baseline_day: date | None,
    threshold_pct: float = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Return the significant price changes between two snapshot dates."""
    return filter_significant_changes(
        compare_dates(summary, day, baseline_day, how="inner"), threshold_pct
    )


def find_movers_since(
    listings: DataFrame,
    baseline_day: date,
    threshold_pct: float = DEFAULT_THRESHOLD_PCT,
    keys: Sequence[str] = GROUP_KEYS,
    value: str = "price",
) -> DataFrame:
    """Return the groups whose cumulative mean has changed significantly since the end of ``baseline_day``.

    Both means are computed in one scan and one aggregation of the landing table; nothing is persisted.
    """
    baseline_value = when(day_of("uploaded_at") <= baseline_day, col(value))
    means = (
        listings.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            avg(value).cast("double").alias("avg_price"),
            avg(baseline_value).cast("double").alias("prev_avg_price"),
        )
    )
    return with_pct_change(filter_significant_changes(means, threshold_pct))
