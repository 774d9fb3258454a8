"""Ad hoc analyst queries whose results are exported as CSV files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.adhoc import run_statement
from forecourt.queries.scenario import (
    RUN_DATE,
    register_listings,
    create_scratch_config,
)
from forecourt.sinks.catalog import register_table
from forecourt.sinks.results import export_result, read_result
from forecourt.sources.tables import read_table, table_path
from forecourt.workspace import new_scratch_path

COUNTRY_OVERVIEW = """
WITH per_make AS (
    SELECT country, IF(due, make, NULL) AS make, COUNT_IF(due) AS n_listings,
           COUNT(IF(due AND finite, price, NULL)) AS n_priced, SUM(IF(due AND finite, price, NULL)) AS price_sum
    FROM (SELECT *, DATE(uploaded_at) <= :day AS due, ABS(price) < DOUBLE('Infinity') AS finite FROM landing)
    GROUP BY 1, 2
), per_date AS (
    SELECT DISTINCT country, IF(ingest_date <= :day, ingest_date, NULL) AS ingest_date FROM summary
), facts AS (
    SELECT *, NULL AS ingest_date FROM per_make
    UNION ALL
    SELECT country, NULL, 0, 0, NULL, ingest_date FROM per_date
)
SELECT country, SUM(n_listings) AS n_listings, COUNT(make) AS n_makes,
       TRY_DIVIDE(SUM(price_sum), SUM(n_priced)) AS mean_price,
       COUNT(ingest_date) AS n_snapshots, MAX(ingest_date) AS last_snapshot
FROM facts
GROUP BY country
"""


def adhoc_sql(
    spark: SparkSession, data_dir: str, as_of_date: date = RUN_DATE
) -> DataFrame:
    """Register the landing and summary tables in the catalog and run the country overview query."""
    config = create_scratch_config(spark)
    register_listings(spark, data_dir, config)
    history = read_table(spark, data_dir, "price_summary")
    register_table(
        spark,
        config.summary_name,
        table_path(data_dir, "price_summary"),
        history.schema,
    )
    return run_statement(
        spark, config, COUNTRY_OVERVIEW, "country_overview", {"day": as_of_date}
    )


def query_result_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all listings, including free-text remarks, to CSV and read them back."""
    listings = read_table(spark, data_dir, "listings")
    result = listings.select(
        "upload_id", "uploaded_at", "make", "country", "price", "remarks"
    )
    return read_result(
        spark,
        export_result(result, new_scratch_path(spark, "results"), "all_listings"),
        result.schema,
    )
