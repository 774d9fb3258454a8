"""Run ad hoc SQL against the landing and summary tables."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from forecourt.config import JobConfig
from forecourt.sinks.catalog import default_database
from forecourt.sinks.landing import LandingTable
from forecourt.sinks.results import export_result, read_result
from forecourt.sinks.summary import SummaryTable


def register_existing_tables(spark: SparkSession, config: JobConfig) -> None:
    """Register the tables written by earlier runs if they are missing from the session's catalog."""
    SummaryTable(spark, config)
    if config.landing_path and not spark.catalog.tableExists(config.landing_name):
        LandingTable(spark, config).attach()


def run_statement(
    spark: SparkSession,
    config: JobConfig,
    statement: str,
    name: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run Spark SQL in the job's database, save the result under ``name`` and return the saved result.

    ``parameters`` are bound to named markers such as ``:day``. Spark errors propagate unchanged.
    Statements without a result set, such as DDL, save nothing.
    """
    results_path = config.require("results_path")
    with default_database(spark, config.database):
        result = spark.sql(statement, args=dict(parameters or {}))
        if not result.columns:
            return result
        return read_result(
            spark, export_result(result, results_path, name), result.schema
        )
