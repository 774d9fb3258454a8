"""Compute snapshots for multiple run dates from a single scan of the landing table.

Snapshots are cumulative, so one scan per day would read the same rows repeatedly. Instead, each row
is assigned to the first run that includes it and carried forward in running totals.
"""

from collections.abc import Sequence
from datetime import date, datetime, time
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    date_add,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    try_divide,
    xxhash64,
)

from forecourt.config import GROUP_KEYS
from forecourt.functions.prices import finite_or_null
from forecourt.functions.times import date_array, day_of
from forecourt.operators.calendar import collect_distinct_days, with_calendar
from forecourt.operators.joins import lookup_join
from forecourt.session import task_count
from forecourt.workspace import materialize_with_metrics

TOTALS_PER_TASK = 500_000

_TOTALS = ("n_rows", "n_priced", "price_sum")


class RunSchedule:
    """A chronological sequence of runs, at most one per day. Each run includes all uploads up to its cutoff."""

    def __init__(self, spark: SparkSession, cutoffs: Sequence[datetime]):
        cutoffs = sorted(cutoffs)
        self.days = [cutoff.date() for cutoff in cutoffs]
        if len(set(self.days)) < len(self.days):
            raise ValueError("A day can have only one snapshot")
        runs = pa.table(
            {
                "run_no": pa.array(range(len(cutoffs)), pa.int32()),
                "cutoff": pa.array(
                    [cutoff.isoformat() for cutoff in cutoffs], pa.string()
                ),
                "run_day": pa.array(self.days, pa.date32()),
                "prev_day": pa.array([None, *self.days][:-1], pa.date32()),
            }
        )
        days_covered = sequence(coalesce(date_add("prev_day", 1), "run_day"), "run_day")
        self._calendar = spark.createDataFrame(runs).select(
            explode(days_covered).alias("day"),
            "run_no",
            col("cutoff").cast("timestamp_ntz"),
        )

    @classmethod
    def at_end_of(cls, spark: SparkSession, days: Sequence[date]) -> Self:
        """Create a schedule with an end-of-day cutoff for each of ``days``."""
        return cls(spark, [datetime.combine(day, time.max) for day in days])

    def with_first_run(
        self, df: DataFrame, timestamp_col: str, output_col: str
    ) -> DataFrame:
        """Add the index of the first run at or after ``timestamp_col``. Rows with no such run are dropped."""
        day = greatest(day_of(timestamp_col), lit(min(self.days, default=None)))
        first_run = col("run_no") + (col(timestamp_col) > col("cutoff")).cast("int")
        return (
            with_calendar(
                df.withColumn("day", day), self._calendar, "run_no", "cutoff", on="day"
            )
            .select(*df.columns, first_run.alias(output_col))
            .filter(col(output_col) < len(self.days))
        )

    def date_of(self, run_no_col: str) -> Column:
        """Return the run date for the run index in ``run_no_col``."""
        return date_array(self.days)[col(run_no_col)]


def cumulative_snapshots(listings: DataFrame, schedule: RunSchedule) -> DataFrame:
    """Compute the snapshot that each run of ``schedule`` would have stored."""
    with_run = schedule.with_first_run(listings, "uploaded_at", "run_no")
    totals = with_run.groupBy(*GROUP_KEYS, "run_no").agg(
        *_total_aggregates(col("price"))
    )
    daily_totals = _running_totals(totals.withColumn("end_no", lit(len(schedule.days))))
    return _totals_to_snapshots(daily_totals, schedule).drop("n_rows")


def snapshots_with_replacement(
    listings: DataFrame, replacements: DataFrame
) -> DataFrame:
    """The snapshot of every upload day, where a file written again replaces its earlier rows.

    ``replacements`` has an ``upload_id`` and its ``replaced_at``. A replaced upload is added to just
    the days on which it counted, never subtracted, so a wild price leaves no rounding trace behind.
    """
    schedule = RunSchedule.at_end_of(
        listings.sparkSession, collect_distinct_days(listings, "uploaded_at")
    )
    end_runs = schedule.with_first_run(replacements, "replaced_at", "end_no").select(
        "upload_id", "end_no"
    )
    prices = listings.select("upload_id", "uploaded_at", *GROUP_KEYS, "price")
    with_run = schedule.with_first_run(prices, "uploaded_at", "run_no")
    spans, metrics = materialize_with_metrics(
        lookup_join(with_run, end_runs, ["upload_id"], "left")
        .fillna({"end_no": len(schedule.days)})
        .groupBy(*GROUP_KEYS, "end_no", "run_no")
        .agg(*_total_aggregates(finite_or_null(col("price"))))
        .filter(col("run_no") < col("end_no")),
        n_spans=count("*"),
        n_groups=approx_count_distinct(xxhash64(*GROUP_KEYS)),
    )
    # Size partitions for one total per group and day; Spark cannot infer this fan-out from the small shuffle input.
    n_totals = metrics["n_spans"] + metrics["n_groups"] * len(schedule.days)
    spans = spans.repartition(
        task_count(listings.sparkSession, n_totals, TOTALS_PER_TASK), *GROUP_KEYS
    )
    daily_totals = (
        _running_totals(spans)
        .groupBy(*GROUP_KEYS, "run_no")
        .agg(*(F.sum(c).alias(c) for c in _TOTALS))
    )
    return _totals_to_snapshots(daily_totals, schedule)


def _total_aggregates(price: Column) -> list[Column]:
    return [
        total.alias(name)
        for name, total in zip(_TOTALS, (count("*"), count(price), F.sum(price)))
    ]


def _running_totals(totals: DataFrame) -> DataFrame:
    """Convert per-run increments to running totals, forward-filled to every run before ``end_no``."""
    window = Window.partitionBy(*GROUP_KEYS, "end_no").orderBy("run_no")
    next_change = coalesce(lead("run_no").over(window), "end_no")
    running = totals.withColumns(
        {name: F.sum(name).over(window) for name in _TOTALS}
        | {"last_no": next_change - 1}
    )
    return running.withColumn("run_no", explode(sequence("run_no", "last_no")))


def _totals_to_snapshots(totals: DataFrame, schedule: RunSchedule) -> DataFrame:
    mean = try_divide("price_sum", "n_priced")
    run_date = schedule.date_of("run_no")
    return totals.select(
        *GROUP_KEYS, mean.alias("avg_price"), run_date.alias("ingest_date"), "n_rows"
    )
