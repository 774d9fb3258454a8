"""Calendar lookup tables with one row per day.

Their size depends on the date range rather than the data volume (a century is 36,525 rows), so
they are the only tables that are broadcast without a size check.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
)

from forecourt.functions.times import date_array, day_of


def collect_distinct_days(df: DataFrame, column: str) -> list[date]:
    """Return the sorted distinct dates in a date or timestamp column."""
    return sorted(
        row.day for row in df.select(day_of(column).alias("day")).distinct().collect()
    )


def get_stored_dates(
    summary: DataFrame, stored_days: list[date] | None = None
) -> DataFrame:
    """Return the summary's distinct dates, scanning it unless ``stored_days`` is provided.

    Each ``ingest_date`` has a zero-based ``date_no``, the adjacent stored dates (``prev_day``,
    ``next_day``), the latest stored date (``last_day``), and the sorted array ``all_days``.
    """
    days = (
        summary.select("ingest_date")
        .distinct()
        .agg(sort_array(collect_list("ingest_date")).alias("all_days"))
    )
    if stored_days:
        days = summary.sparkSession.range(1, numPartitions=1).select(
            sort_array(date_array(stored_days)).alias("all_days")
        )
    return days.select(
        "all_days", posexplode("all_days").alias("date_no", "ingest_date")
    ).withColumns(
        {
            "prev_day": get("all_days", col("date_no") - 1),
            "next_day": get("all_days", col("date_no") + 1),
            "last_day": try_element_at("all_days", lit(-1)),
        }
    )


def with_calendar(
    df: DataFrame, calendar: DataFrame, *columns: str, on: str = "ingest_date"
) -> DataFrame:
    """Add ``columns`` from a calendar table, using a broadcast join to avoid shuffling ``df``."""
    return df.join(broadcast(calendar.select(on, *columns)), on)


def build_comparison_calendar(summary: DataFrame) -> DataFrame:
    """Return each possible run date with its row count and the date of its baseline snapshot."""
    counts = summary.groupBy("ingest_date").agg(count("*").alias("n_rows"))
    stored_days = counts.agg(
        sort_array(collect_list(struct("ingest_date", "n_rows"))).alias("days")
    )
    last_day = try_element_at("days.ingest_date", lit(-1))
    day_after_last = struct(
        date_add(last_day, 1).alias("ingest_date"), lit(0).cast("long").alias("n_rows")
    )
    gap_start = coalesce(date_add("prev_day", 1), "day.ingest_date")
    return (
        stored_days.select(
            "days",
            posexplode(array_append("days", day_after_last)).alias("date_no", "day"),
        )
        .withColumn("prev_day", get("days.ingest_date", col("date_no") - 1))
        .withColumn("run_date", explode(sequence(gap_start, "day.ingest_date")))
        .select(
            "run_date",
            "prev_day",
            when(col("run_date") == col("day.ingest_date"), col("day.n_rows"))
            .otherwise(0)
            .alias("n_rows"),
        )
    )
