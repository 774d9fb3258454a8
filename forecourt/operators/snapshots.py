"""Daily snapshots of the average price per group, and related aggregations."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    explode,
    grouping,
    least,
    lit,
    sequence,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, StringType

from forecourt.config import GROUP_KEYS
from forecourt.functions.csv_text import parse_value
from forecourt.functions.prices import finite_or_null, is_positive_finite
from forecourt.functions.text import clean_key
from forecourt.functions.times import day_of, month_of


def average_by(
    listings: DataFrame, keys: Sequence[str] = GROUP_KEYS, value_col: str = "price"
) -> DataFrame:
    """Average the non-null values of ``value_col`` per group. No cleaning is applied, and null keys form groups too.

    In a string column, values that are not plain numbers, such as ``POA``, are treated as null.
    """
    value = col(value_col)
    if isinstance(listings.select(value_col).schema[0].dataType, StringType):
        value = parse_value(value, DoubleType())
    return listings.groupBy(*keys).agg(avg(value).cast("double").alias("avg_price"))


def daily_snapshot(
    listings: DataFrame,
    run_date: date,
    keys: Sequence[str] = GROUP_KEYS,
    value_col: str = "price",
) -> DataFrame:
    """Compute averages over all listings ingested so far, with ``run_date`` as the ``ingest_date``."""
    return average_by(listings, keys, value_col).withColumn(
        "ingest_date", lit(run_date)
    )


def read_snapshot(
    summary: DataFrame, snapshot_date: date | None, keys: Sequence[str] = GROUP_KEYS
) -> DataFrame:
    """Return the keys and averages stored for ``snapshot_date``, or no rows if it is ``None``."""
    return summary.filter(col("ingest_date") == lit(snapshot_date)).select(
        *keys, "avg_price"
    )


def previous_date(summary: DataFrame, run_date: date) -> date | None:
    """Return the latest date before ``run_date`` in the whole summary, which may not be the previous calendar day."""
    return (
        summary.filter(col("ingest_date") < run_date)
        .agg(F.max("ingest_date"))
        .first()[0]
    )


def is_usable(value_col: str = "price") -> Column:
    """Check whether a row has a non-null make and country and a positive, finite price."""
    return (
        col("make").isNotNull()
        & col("country").isNotNull()
        & is_positive_finite(col(value_col))
    )


def usable_rows(df: DataFrame, value_col: str = "price") -> DataFrame:
    """Return the rows that satisfy :func:`is_usable`."""
    return df.filter(is_usable(value_col))


def average_by_normalized_keys(listings: DataFrame) -> DataFrame:
    """Average prices per group after normalizing the keys' case, padding and Unicode form.

    Rows are pre-aggregated by their raw keys, so each variant is normalized only once.
    """
    price = finite_or_null(col("price"))
    raw_key_totals = listings.groupBy(*GROUP_KEYS).agg(
        count("*").alias("n_rows"),
        count(price).alias("n_priced"),
        F.sum(price).alias("price_sum"),
    )
    return (
        raw_key_totals.withColumns({key: clean_key(col(key)) for key in GROUP_KEYS})
        .groupBy(*GROUP_KEYS)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_spellings"),
            try_divide(F.sum("price_sum"), F.sum("n_priced")).alias("avg_price"),
        )
    )


def trailing_averages(listings: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute rolling averages of the usable rows uploaded in the ``window_days`` ending on each calendar day.

    Rows are pre-aggregated by day, so only daily totals are exploded into the overlapping windows.
    """
    price = when(is_usable(), col("price"))
    daily_totals = listings.groupBy(
        *GROUP_KEYS, day_of("uploaded_at").alias("day")
    ).agg(count(price).alias("n_rows"), F.sum(price).alias("price_sum"))
    last_day = listings.agg(F.max(day_of("uploaded_at"))).first()[0]
    last_window_end = least(date_add("day", window_days - 1), lit(last_day))
    return (
        daily_totals.filter(col("n_rows") > 0)
        .withColumn("window_end", explode(sequence("day", last_window_end)))
        .groupBy("window_end", *GROUP_KEYS)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("price_sum") / F.sum("n_rows")).alias("avg_price"),
        )
    )


def price_cube(listings: DataFrame) -> DataFrame:
    """Aggregate counts and prices by make, country and month, with all subtotals.

    The input is pre-aggregated at the finest grain, so the cube does not replicate raw rows eight
    times. The ``all_*`` flags distinguish subtotals from null keys.
    """
    price = finite_or_null(col("price"))
    monthly_stats = listings.groupBy(
        *GROUP_KEYS, month_of("uploaded_at").alias("month_start")
    ).agg(
        count("*").alias("n_rows"),
        count(price).alias("n_priced"),
        F.sum(price).alias("price_sum"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )
    subtotal_flags = {
        "make": "all_makes",
        "country": "all_countries",
        "month_start": "all_months",
    }
    return monthly_stats.cube(*subtotal_flags).agg(
        *(
            (grouping(column) == 1).alias(flag)
            for column, flag in subtotal_flags.items()
        ),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_priced").alias("n_priced"),
        try_divide(F.sum("price_sum"), F.sum("n_priced")).alias("avg_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )
