"""Queries that compare prices across makes, countries and listings."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import markets
from forecourt.sources.tables import read_table


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest price increases and decreases per country and snapshot."""
    return markets.rank_price_changes(read_table(spark, data_dir, "price_summary"))


def cross_country_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries with the lowest and highest average price per make and date."""
    return markets.country_spreads(read_table(spark, data_dir, "price_summary"))


def country_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained price index per country, controlling for changes in the set of makes."""
    return markets.chained_country_index(read_table(spark, data_dir, "price_summary"))


def listing_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's price with the latest group average available at upload time."""
    return markets.compare_to_market(
        read_table(spark, data_dir, "listings"),
        read_table(spark, data_dir, "price_summary"),
    )
