"""Schema discovery for uploaded files, with column statistics cached between runs."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.types import DoubleType, StructField, StructType

from forecourt.config import GROUP_KEYS, JobConfig
from forecourt.operators.joins import sort_merge_join
from forecourt.plans.ingestion import register_landing_table
from forecourt.sinks.keyed_table import KeyedTable
from forecourt.sinks.outbox import DISCOVERY_ERROR, Outbox
from forecourt.sources.csv_files import LANDING_SCHEMA, scan_by_name
from forecourt.sources.schema_discovery import (
    COUNTS_SCHEMA,
    build_column_profile,
    count_values,
    table_schema,
)
from forecourt.sources.upload_folder import FILE_SCHEMA, FileListing, UploadFolder
from forecourt.workspace import materialize_with_metrics


class ColumnStatsCache:
    """Per-file column statistics from the last successful discovery, so later runs read only changed files."""

    def __init__(self, spark: SparkSession, config: JobConfig):
        self.config = config
        location = f"{config.require('landing_path')}/columns"
        self._counts = KeyedTable(
            spark, location, f"{FILE_SCHEMA}, {COUNTS_SCHEMA}", ["path", "column_name"]
        )

    def discover(self, folder: UploadFolder, listing: FileListing) -> None:
        """Refresh the cached statistics to match the folder listing. A failure leaves the cache unchanged."""
        file_keys = listing.files.columns
        cached_counts = self._counts.read()
        changed_files = FileListing.of(
            sort_merge_join(listing.files, cached_counts, file_keys, "left_anti")
        )
        counts = cached_counts.unionByName(
            count_values(folder.read(changed_files), per=file_keys)
        )
        self._counts.replace(
            "discovery", sort_merge_join(listing.files, counts, file_keys, "left")
        )

    def profile(self) -> DataFrame:
        """Return the cached columns with their inferred types, excluding unnamed columns."""
        return build_column_profile(self._counts.read().filter("column_name <> ''"))

    def schema(self, run_date: date) -> StructType:
        """Return the load schema (empty if unknown). ``price`` is always a double, as a stale type could lose values."""
        _, inferred = _resolve_profile_and_schema(
            self.profile(), self._counts.read(), self.config, run_date
        )
        return StructType(
            [
                StructField("price", DoubleType()) if field.name == "price" else field
                for field in inferred
            ]
        )


def discover_landing_schema(
    files: DataFrame, config: JobConfig, run_date: date
) -> DataFrame:
    """Load archived files as the landing table with an inferred schema, and return the full column profile.

    Rerunning picks up new files and columns. A failure is recorded in the outbox and leaves the table
    unchanged.
    """
    spark = files.sparkSession
    location = f"{config.require('landing_path')}/discovered-{uuid.uuid4().hex}"
    with Outbox(spark, config).reporting_failure(DISCOVERY_ERROR, run_date):
        file_counts = count_values(files, per=["object_key"])
        profile, schema = _resolve_profile_and_schema(
            build_column_profile(count_values(files)), file_counts, config, run_date
        )
        schema = schema or LANDING_SCHEMA
        scan_by_name(files, schema, required=GROUP_KEYS).write.parquet(location)
        register_landing_table(spark, config, location, schema)
    return profile.select(
        "column_name", "data_type", "n_files", "n_values", "n_numeric"
    )


def _resolve_profile_and_schema(
    profile: DataFrame, file_counts: DataFrame, config: JobConfig, run_date: date
) -> tuple[DataFrame, StructType]:
    """Return the materialized profile and its schema. Report the widest file if the column limit is exceeded."""
    profile, metrics = materialize_with_metrics(profile, n_columns=count("*"))
    schema = table_schema(profile)
    if n_dropped := metrics["n_columns"] - len(schema):
        width, key = file_counts.agg(F.max(struct("width", "object_key"))).first()[0]
        message = f"The landing table has no room for {n_dropped} columns. The header of {key} has {width} names."
        Outbox(profile.sparkSession, config).record_failure(
            DISCOVERY_ERROR, run_date, message
        )
    return profile, schema
