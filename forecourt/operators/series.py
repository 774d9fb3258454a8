"""Time series operations on the summary table, with one series per make and country.

A series has at most one *price level* per date. The summary is first reduced to levels with map-side
aggregation, so a window over a series has one row per date even if the summary contains duplicates.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
    when,
)

from forecourt.config import GROUP_KEYS
from forecourt.operators.calendar import get_stored_dates, with_calendar
from forecourt.operators.snapshots import usable_rows


def price_levels(summary: DataFrame) -> DataFrame:
    """Return the largest positive, finite ``avg_price`` per series and date."""
    usable = usable_rows(summary, "avg_price")
    return usable.groupBy(*GROUP_KEYS, "ingest_date").agg(
        F.max("avg_price").alias("avg_price")
    )


def series_window(order_by: Column | str = "ingest_date") -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return Window.partitionBy(*GROUP_KEYS).orderBy(order_by)


def with_previous_level(summary: DataFrame, *calendar_columns: str) -> DataFrame:
    """Return price levels with ``prev_avg_price``, the level on the previous snapshot date.

    It is null if the series was missing on that date; earlier levels are not forward-filled.
    ``calendar_columns`` names additional columns of :func:`get_stored_dates` to include.
    """
    levels = with_calendar(
        price_levels(summary), get_stored_dates(summary), "prev_day", *calendar_columns
    )
    return levels.withColumn("prev_avg_price", level_on_previous_date())


def level_on_previous_date() -> Column:
    """Return the series' price level on ``prev_day``, or null if missing. Requires a ``prev_day`` column."""
    is_consecutive = lag("ingest_date").over(series_window()) == col("prev_day")
    return when(is_consecutive, lag("avg_price").over(series_window()))


def weekly_bars(summary: DataFrame) -> DataFrame:
    """Compute open, high, low and close (OHLC) levels per series and week, Monday to Sunday."""
    return (
        price_levels(summary)
        .groupBy(*GROUP_KEYS, trunc("ingest_date", "week").alias("week_start"))
        .agg(
            min_by("avg_price", "ingest_date").alias("open_price"),
            F.max("avg_price").alias("high_price"),
            F.min("avg_price").alias("low_price"),
            max_by("avg_price", "ingest_date").alias("close_price"),
            count("*").alias("n_days"),
        )
    )


def validity_intervals(summary: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity intervals for price levels. ``valid_to`` is exclusive, and null for current levels."""
    is_interval_start = ~col("avg_price").eqNullSafe(col("prev_avg_price"))
    return (
        with_previous_level(summary, "next_day")
        .withColumn(
            "valid_from",
            F.max(when(is_interval_start, col("ingest_date"))).over(series_window()),
        )
        .groupBy(*GROUP_KEYS, "valid_from")
        .agg(
            max_by("next_day", "ingest_date").alias("valid_to"),
            F.max("avg_price").alias("avg_price"),
            count("*").alias("n_snapshots"),
        )
    )


def detect_group_churn(summary: DataFrame) -> DataFrame:
    """Find the groups that are ``new``, ``returned`` or ``vanished`` on each date, regardless of price."""
    group_dates = summary.select(*GROUP_KEYS, "ingest_date").dropna().distinct()
    history = (
        with_calendar(group_dates, get_stored_dates(summary), "prev_day", "next_day")
        .withColumn("seen_before", lag("ingest_date").over(series_window()))
        .withColumn("seen_next", lead("ingest_date").over(series_window()))
    )

    def build_event(day: str, status: Column, last_seen: str) -> Column:
        return struct(
            col(day).alias("ingest_date"),
            status.alias("status"),
            col(last_seen).alias("last_seen"),
        )

    was_absent = ~col("seen_before").eqNullSafe(col("prev_day"))
    will_be_absent = ~col("seen_next").eqNullSafe(col("next_day"))
    entry_status = when(col("seen_before").isNull(), "new").otherwise("returned")
    entry_event = when(
        was_absent, build_event("ingest_date", entry_status, "seen_before")
    )
    exit_event = when(
        will_be_absent, build_event("next_day", lit("vanished"), "ingest_date")
    )
    return (
        history.select(
            *GROUP_KEYS, explode(array(entry_event, exit_event)).alias("change")
        )
        .filter(col("change").isNotNull())
        .select("change.ingest_date", *GROUP_KEYS, "change.status", "change.last_seen")
    )


def last_known_changes(summary: DataFrame) -> DataFrame:
    """Compare each series' latest price level with its previous one, regardless of the gap between them."""
    window = series_window()
    return (
        price_levels(summary)
        .withColumns(
            {
                "prev_date": lag("ingest_date").over(window),
                "prev_avg_price": lag("avg_price").over(window),
                "is_last": lead("ingest_date").over(window).isNull(),
            }
        )
        .filter("is_last")
        .select(
            *GROUP_KEYS,
            col("ingest_date").alias("last_date"),
            "avg_price",
            "prev_date",
            "prev_avg_price",
            (col("avg_price") / col("prev_avg_price")).alias("ratio"),
        )
    )
