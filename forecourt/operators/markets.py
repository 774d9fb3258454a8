"""Price comparisons across makes and countries, derived from the summary table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    date_sub,
    exp,
    explode,
    last,
    lead,
    lit,
    log,
    row_number,
    sequence,
    struct,
    when,
)

from forecourt.config import GROUP_KEYS
from forecourt.functions.times import day_of
from forecourt.operators.calendar import get_stored_dates, with_calendar
from forecourt.operators.joins import lookup_join
from forecourt.operators.series import series_window, with_previous_level, price_levels
from forecourt.operators.snapshots import usable_rows


def rank_price_changes(summary: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank the largest price increases and decreases per country and date.

    Each task shuffles only its local ``top_n``.
    """
    ratio = col("ratio")
    rank_window = Window.partitionBy("ingest_date", "country", "direction").orderBy(
        "extremity", "make"
    )
    return (
        with_previous_level(summary)
        .withColumn("ratio", col("avg_price") / col("prev_avg_price"))
        .filter(ratio != 1)
        .withColumns(
            {
                "direction": when(ratio > 1, "up").otherwise("down"),
                "extremity": when(ratio > 1, -ratio).otherwise(ratio),
            }
        )
        .select(
            "ingest_date",
            "country",
            "direction",
            row_number().over(rank_window).alias("place"),
            "make",
            ratio,
        )
        .filter(col("place") <= top_n)
    )


def country_spreads(summary: DataFrame) -> DataFrame:
    """Find the lowest- and highest-priced country per make and date. Ties go to the first country by code point."""
    return (
        price_levels(summary)
        .groupBy("ingest_date", "make")
        .agg(
            count("*").alias("n_countries"),
            F.min(struct("avg_price", "country"))["country"].alias("low_country"),
            F.min("avg_price").alias("low_price"),
            F.min(struct(-col("avg_price"), "country"))["country"].alias(
                "high_country"
            ),
            F.max("avg_price").alias("high_price"),
        )
        .filter(col("n_countries") > 1)
        .withColumn("spread", col("high_price") / col("low_price"))
    )


def chained_country_index(summary: DataFrame) -> DataFrame:
    """Compute a chained Jevons index per country, starting at 100.

    Each link is the geometric mean of the price ratios of the makes present on both dates, so added
    or removed makes do not affect the index. A date with no matched makes has a link of 1.
    """
    country_window = Window.partitionBy("country").orderBy("ingest_date")
    log_ratio = log("avg_price") - log("prev_avg_price")
    observed = (
        with_previous_level(summary, "last_day")
        .groupBy("country", "ingest_date", "last_day")
        .agg(count(log_ratio).alias("n_matched"), avg(log_ratio).alias("log_link"))
        .fillna({"log_link": 0.0})
        .withColumns(
            {
                "price_index": 100 * exp(F.sum("log_link").over(country_window)),
                "observed_on": col("ingest_date"),
                "holds_through": coalesce(
                    date_sub(lead("ingest_date").over(country_window), 1), "last_day"
                ),
            }
        )
    )
    forward_filled = observed.withColumn(
        "ingest_date", explode(sequence("observed_on", "holds_through"))
    )
    is_observed = col("ingest_date") == col("observed_on")
    return with_calendar(forward_filled, get_stored_dates(summary)).select(
        "country",
        "ingest_date",
        when(is_observed, col("n_matched")).otherwise(0).alias("n_matched"),
        when(is_observed, exp("log_link")).otherwise(1.0).alias("link"),
        "price_index",
    )


def compare_to_market(listings: DataFrame, summary: DataFrame) -> DataFrame:
    """Compare each usable listing with the latest price level of its series before the upload date.

    The as-of lookup runs over distinct (series, day) pairs, and the result is joined back to the listings.
    """
    usable = usable_rows(listings).select(
        "upload_id",
        "listing_id",
        *GROUP_KEYS,
        "price",
        day_of("uploaded_at").alias("day")
    )
    lookup_keys = usable.select(*GROUP_KEYS, "day", lit(True).alias("asked"))
    price_history = usable_rows(summary, "avg_price").withColumnRenamed(
        "ingest_date", "day"
    )
    preceding_window = series_window("day").rowsBetween(Window.unboundedPreceding, -1)
    market_prices = (
        lookup_keys.unionByName(price_history, allowMissingColumns=True)
        .groupBy(*GROUP_KEYS, "day")
        .agg(bool_or("asked").alias("asked"), F.max("avg_price").alias("level"))
        .withColumns(
            {
                "market_date": F.max(when(col("level").isNotNull(), col("day"))).over(
                    preceding_window
                ),
                "market_price": last("level", ignorenulls=True).over(preceding_window),
            }
        )
        .filter(col("asked") & col("market_date").isNotNull())
        .drop("asked", "level")
    )
    ratio = col("price") / col("market_price")
    return lookup_join(usable, market_prices, [*GROUP_KEYS, "day"], "left").select(
        "upload_id",
        "listing_id",
        *GROUP_KEYS,
        "price",
        "market_date",
        "market_price",
        ratio.alias("ratio")
    )
