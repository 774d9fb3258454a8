"""Default dates and scratch deployment helpers for the built-in queries."""

import uuid
from collections.abc import Iterator, Sequence
from datetime import date, datetime, time
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from forecourt.config import JobConfig
from forecourt.functions.times import timestamp_ntz_literal
from forecourt.plans.ingestion import register_landing_table
from forecourt.sinks.summary import SummaryTable
from forecourt.sources.tables import SCHEMAS, read_table, table_path
from forecourt.workspace import new_scratch_path

END_OF_JANUARY = date(2024, 1, 31)
END_OF_FEBRUARY = date(2024, 2, 29)
RUN_DATE = date(2024, 3, 31)


def create_scratch_config(spark: SparkSession, **settings: Any) -> JobConfig:
    """Create an isolated job config with a unique database name and scratch locations."""
    return JobConfig.under(
        new_scratch_path(spark, "deployment"),
        database=f"prices_{uuid.uuid4().hex}",
        **settings,
    )


def register_listings(spark: SparkSession, data_dir: str, config: JobConfig) -> None:
    """Register ``listings`` from ``data_dir`` as the landing table without copying the data."""
    register_landing_table(
        spark,
        config,
        table_path(data_dir, "listings"),
        StructType.fromDDL(SCHEMAS["listings"]),
    )


def seed_summary_table(
    spark: SparkSession, data_dir: str, config: JobConfig
) -> SummaryTable:
    """Initialize the summary table with ``price_summary`` from ``data_dir`` and return it."""
    summary = SummaryTable(spark, config)
    summary.initialize(read_table(spark, data_dir, "price_summary"))
    return summary


def split_by_arrival(
    df: DataFrame, arrival_col: str, cutoff_dates: Sequence[date] = (END_OF_FEBRUARY,)
) -> Iterator[DataFrame]:
    """Split ``df`` by arrival time, yielding one batch per inclusive cutoff date and then the remaining rows."""
    cutoff_filters = [
        col(arrival_col) <= timestamp_ntz_literal(datetime.combine(day, time.max))
        for day in cutoff_dates
    ]
    for within_prev_cutoff, within_cutoff in pairwise(
        [lit(False), *cutoff_filters, lit(True)]
    ):
        yield df.filter(within_cutoff & ~within_prev_cutoff)
