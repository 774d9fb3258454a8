"""Backtest the alert rule against the full snapshot history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    sequence,
    when,
    xxhash64,
)

from forecourt.config import DEFAULT_THRESHOLD_PCT, GROUP_KEYS
from forecourt.functions.prices import alert_cutoff, unrounded_percent_change
from forecourt.operators.calendar import get_stored_dates, with_calendar
from forecourt.operators.changes import filter_significant_changes, with_pct_change
from forecourt.operators.joins import has_hot_key, skew_aware_join
from forecourt.workspace import materialize

CANDIDATE_THRESHOLDS = (1, 2, 5, 10, 15, 20, 30, 50)


def _find_alerting_pairs(
    summary: DataFrame, threshold_pct: float, stored_days: list[date] | None = None
) -> DataFrame:
    """Return each group's price pairs on consecutive stored dates that trigger an alert.

    ``copies`` and ``prev_copies`` hold the number of stored rows that each side represents.

    This normally takes one scan and one shuffle. If a (group, date) key is hot, duplicate rows are
    collapsed into counts so they are compared only once, and the pairs are built with a skew-aware join.
    """
    prices = summary.select(*GROUP_KEYS, "ingest_date", "avg_price").dropna()
    calendar = get_stored_dates(summary, stored_days)
    if has_hot_key(prices, [*GROUP_KEYS, "ingest_date"]):
        price_counts = materialize(_count_duplicates(prices))
        previous = price_counts.toDF(
            *GROUP_KEYS, "prev_day", "prev_avg_price", "prev_copies"
        )
        pairs = skew_aware_join(
            with_calendar(price_counts, calendar, "prev_day"),
            previous,
            [*GROUP_KEYS, "prev_day"],
        )
    else:
        group_window = Window.partitionBy(xxhash64(*GROUP_KEYS), *GROUP_KEYS).orderBy(
            "date_no"
        )
        pairs = (
            with_calendar(prices, calendar, "prev_day", "date_no")
            .withColumn(
                "earlier",
                collect_list("avg_price").over(group_window.rangeBetween(-1, -1)),
            )
            .withColumn("prev_avg_price", explode("earlier"))
            .withColumns({"copies": lit(1), "prev_copies": lit(1)})
        )
    return filter_significant_changes(pairs, threshold_pct)


def _count_duplicates(df: DataFrame) -> DataFrame:
    """Count duplicates as ``copies``. Zeros are grouped as strings because -0.0 equals 0.0 but prints differently."""
    price = col("avg_price")
    return (
        df.groupBy(
            *GROUP_KEYS,
            "ingest_date",
            price.alias("value"),
            when(price == 0, price.cast("string"))
        )
        .agg(first(price).alias("avg_price"), count("*").alias("copies"))
        .select(*df.columns, "copies")
    )


def replay_alerts(
    summary: DataFrame,
    threshold_pct: float = DEFAULT_THRESHOLD_PCT,
    stored_days: list[date] | None = None,
) -> DataFrame:
    """Return the alerts that a run on each stored date would have raised, one per pair of stored rows.

    Pass the summary's ``stored_days``, if known, to avoid a scan.
    """
    alerts = with_pct_change(_find_alerting_pairs(summary, threshold_pct, stored_days))
    for count_col in ("copies", "prev_copies"):
        alerts = alerts.withColumn(count_col, explode(sequence(lit(1), count_col)))
    return alerts.select(
        "ingest_date",
        "prev_day",
        *GROUP_KEYS,
        "avg_price",
        "prev_avg_price",
        "pct_change"
    )


def sweep_thresholds(
    summary: DataFrame, thresholds: Sequence[int] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Count the alerts each threshold would have raised, and the groups and days affected.

    Pairs are pre-aggregated by the number of thresholds they reach, in the same task that compares them.
    """
    sorted_thresholds = sorted(set(thresholds))
    abs_change = F.abs(
        unrounded_percent_change(col("avg_price"), col("prev_avg_price"))
    )
    n_reached = sum(
        (abs_change >= alert_cutoff(threshold)).cast("int")
        for threshold in sorted_thresholds
    )
    by_day = ("threshold_pct", "ingest_date")
    by_group = ("threshold_pct", *GROUP_KEYS)
    alert_counts = (
        _find_alerting_pairs(summary, sorted_thresholds[0])
        .groupBy(*GROUP_KEYS, "prev_day", "ingest_date", n_reached.alias("n_reached"))
        .agg(F.sum(col("copies") * col("prev_copies")).alias("n_alerts"))
        .withColumn(
            "threshold_pct", explode(F.slice(lit(sorted_thresholds), 1, "n_reached"))
        )
        .groupingSets([by_day, by_group], "threshold_pct", "ingest_date", *GROUP_KEYS)
        .agg(F.sum("n_alerts").alias("n_alerts"))
    )
    all_thresholds = summary.sparkSession.range(1).select(
        explode(lit(sorted_thresholds)).alias("threshold_pct")
    )
    daily_alerts = when(col("ingest_date").isNotNull(), col("n_alerts")).otherwise(0)
    return (
        alert_counts.unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy("threshold_pct")
        .agg(
            F.sum(daily_alerts).alias("n_alerts"),
            count("make").alias("n_groups"),
            count("ingest_date").alias("n_days"),
            F.max(daily_alerts).alias("max_per_day"),
        )
    )
