"""Alert rules that complement the day-over-day threshold by reducing noise or detecting changes it misses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    inline,
    isnan,
    last,
    lead,
    lit,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from forecourt.config import DEFAULT_THRESHOLD_PCT, GROUP_KEYS
from forecourt.functions.prices import is_significant_change
from forecourt.operators.calendar import get_stored_dates, with_calendar
from forecourt.operators.changes import is_significant, filter_significant_changes
from forecourt.operators.series import (
    series_window,
    with_previous_level,
    level_on_previous_date,
    price_levels,
)


def apply_alert_cooldown(
    summary: DataFrame,
    threshold_pct: float = DEFAULT_THRESHOLD_PCT,
    quiet_days: int = 7,
) -> DataFrame:
    """Return the alerts that remain when each sent alert starts a ``quiet_days`` cooldown for its series.

    Whether an alert is sent depends on which earlier ones were, so each series' alerts are processed
    in date order. Suppressed alerts do not extend the cooldown; ``n_suppressed`` counts them.
    """

    def append_unless_suppressed(acc: Column, alert: Column) -> Column:
        in_cooldown = (
            datediff(alert["ingest_date"], try_element_at(acc, lit(-1))["ingest_date"])
            < quiet_days
        )
        return when(in_cooldown, acc).otherwise(array_append(acc, alert))

    cooldown_window = series_window(unix_date("ingest_date")).rangeBetween(
        Window.currentRow, quiet_days - 1
    )
    detail_cols = ("avg_price", "prev_avg_price", "n_suppressed")
    return (
        filter_significant_changes(with_previous_level(summary), threshold_pct)
        .withColumn("n_suppressed", count("*").over(cooldown_window) - 1)
        .groupBy(*GROUP_KEYS)
        .agg(
            sort_array(collect_list(struct("ingest_date", *detail_cols))).alias(
                "alerts"
            )
        )
        .select(
            *GROUP_KEYS,
            inline(
                aggregate("alerts", F.slice("alerts", 1, 0), append_unless_suppressed)
            )
        )
        .select("ingest_date", *GROUP_KEYS, *detail_cols)
    )


def classify_alert_outcomes(
    summary: DataFrame,
    threshold_pct: float = DEFAULT_THRESHOLD_PCT,
    within_days: int = 7,
    tolerance_pct: float = 2.0,
) -> DataFrame:
    """Classify each alert by whether the price ``reverted`` to its previous level, ``held``, or is still ``open``."""
    alert_date = col("ingest_date")
    prev_price = col("prev_avg_price")

    def get_reversion_date(offset: int) -> Column:
        lead_date, lead_price = (
            lead(name, offset).over(series_window())
            for name in ("ingest_date", "avg_price")
        )
        has_reverted = (
            F.abs(lead_price - prev_price) * (100 / tolerance_pct) <= prev_price
        )
        return when(
            has_reverted & (datediff(lead_date, alert_date) <= within_days), lead_date
        )

    outcome = (
        when(col("reverted_on").isNotNull(), "reverted")
        .when(datediff("last_day", alert_date) < within_days, "open")
        .otherwise("held")
    )
    return (
        with_previous_level(summary, "last_day")
        .withColumn(
            "reverted_on",
            coalesce(
                *(get_reversion_date(offset) for offset in range(1, within_days + 1))
            ),
        )
        .filter(is_significant(threshold_pct))
        .select(
            alert_date,
            *GROUP_KEYS,
            "avg_price",
            prev_price,
            "reverted_on",
            outcome.alias("outcome")
        )
    )


def detect_slow_drifts(
    summary: DataFrame,
    threshold_pct: float = DEFAULT_THRESHOLD_PCT,
    span_days: int = 30,
) -> DataFrame:
    """Return price levels that changed significantly over ``span_days`` without triggering a daily alert.

    The baseline is the latest date in ``summary`` that is at least ``span_days`` earlier.
    """
    candidate_dates = F.filter(
        "all_days", lambda day: datediff("ingest_date", day) >= span_days
    )
    calendar = get_stored_dates(summary).withColumn(
        "base_date", array_max(candidate_dates)
    )
    baseline_window = series_window(unix_date("ingest_date")).rangeBetween(
        Window.unboundedPreceding, -span_days
    )
    has_baseline = last("ingest_date").over(baseline_window) == col("base_date")
    last_alert_date = F.max(
        when(is_significant(threshold_pct), col("ingest_date"))
    ).over(series_window())
    return (
        with_calendar(price_levels(summary), calendar, "prev_day", "base_date")
        .withColumn("prev_avg_price", level_on_previous_date())
        .withColumn(
            "alerted_since", (last_alert_date > col("base_date")).eqNullSafe(True)
        )
        .withColumn(
            "base_price", when(has_baseline, last("avg_price").over(baseline_window))
        )
        .filter(
            is_significant_change(col("avg_price"), col("base_price"), threshold_pct)
            & ~col("alerted_since")
        )
        .select("ingest_date", *GROUP_KEYS, "base_date", "base_price", "avg_price")
    )


def detect_band_breaches(
    summary: DataFrame, lookback: int = 20, min_levels: int = 10, z_limit: float = 4.0
) -> DataFrame:
    """Return levels at least ``z_limit`` standard deviations from the mean of the previous ``lookback`` levels."""
    rolling_window = series_window().rowsBetween(-lookback, -1)
    return (
        price_levels(summary)
        .withColumns(
            {
                "n_earlier": row_number().over(series_window()) - 1,
                "window_mean": avg("avg_price").over(rolling_window),
                "window_sd": stddev_samp("avg_price").over(rolling_window),
            }
        )
        .withColumn(
            "z_score", try_divide(col("avg_price") - col("window_mean"), "window_sd")
        )
        .filter(
            (col("n_earlier") >= min_levels)
            & (F.abs("z_score") >= z_limit)
            & ~isnan("z_score")
        )
        .select(
            "ingest_date",
            *GROUP_KEYS,
            "avg_price",
            "window_mean",
            "window_sd",
            "z_score"
        )
    )
