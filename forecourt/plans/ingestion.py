"""Jobs that ingest uploaded files into tables and reject invalid input."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from forecourt import filesystem
from forecourt.config import JobConfig
from forecourt.functions.times import day_of
from forecourt.operators.calendar import collect_distinct_days
from forecourt.operators.joins import lookup_join
from forecourt.operators.quality import assess_uploads
from forecourt.sinks.catalog import ensure_database, register_table
from forecourt.sinks.parquet import (
    read_or_empty,
    write_partitioned,
    write_split_by_condition,
)
from forecourt.sources.csv_files import (
    LANDING_SCHEMA,
    REJECTION_COLUMNS,
    find_rejected_files,
    scan_by_name,
    scan_by_position,
    validate_records,
)
from forecourt.workspace import materialize

log = logging.getLogger(__name__)

COMPACT_SCHEMA = StructType(
    [
        *LANDING_SCHEMA,
        StructField("model", StringType()),
        StructField("engine_l", DoubleType()),
    ]
)


class IngestionResult(NamedTuple):
    """A job's accepted and rejected output, both read back from storage."""

    accepted: DataFrame
    rejected: DataFrame
    accepted_location: str


def load_files(
    files: DataFrame, location: str, schema: StructType = LANDING_SCHEMA
) -> IngestionResult:
    """Write typed records from all CSV files, plus a report of missing files and header mismatches."""
    observation = Observation()
    scanned = scan_by_position(files, schema).observe(
        observation, count("reason").alias("n_refused")
    )
    loaded_path, rejected_path = write_split_by_condition(
        scanned, location, col("reason").isNull(), ("loaded", "refused")
    )
    if observation.get["n_refused"]:
        log.warning(
            "CSV files are missing, or their header does not start with %s: see %s",
            schema.names,
            rejected_path,
        )
    spark = files.sparkSession
    report = read_or_empty(
        spark,
        rejected_path,
        scanned.select("upload_id", "object_key", *REJECTION_COLUMNS).schema,
    )
    return IngestionResult(
        read_or_empty(spark, loaded_path, scanned.drop(*REJECTION_COLUMNS).schema),
        report.distinct(),
        loaded_path,
    )


def register_landing_table(
    spark: SparkSession,
    config: JobConfig,
    location: str,
    schema: StructType | None,
    **options: str,
) -> None:
    """Register the files at ``location`` as the external landing table, creating the database if needed.

    The format is Parquet unless ``options`` specifies another ``source``.
    """
    if not filesystem.exists(spark, location):
        raise FileNotFoundError(f"There is no landing table at {location}")
    ensure_database(spark, config)
    register_table(spark, config.landing_name, location, schema, **options)


def quarantine_records(files: DataFrame, location: str) -> IngestionResult:
    """Write valid records to a clean table, and quarantine invalid files and records with a rejection reason."""
    validated = validate_records(files)
    clean_path, quarantine_path = write_split_by_condition(
        validated, location, col("reason").isNull(), ("clean", "quarantine")
    )
    return IngestionResult(
        read_or_empty(
            files.sparkSession, clean_path, validated.drop("reason", "content").schema
        ),
        read_or_empty(
            files.sparkSession,
            quarantine_path,
            validated.drop(*LANDING_SCHEMA.names).schema,
        ),
        clean_path,
    )


def compact_files(
    files: DataFrame, location: str, schema: StructType = COMPACT_SCHEMA
) -> IngestionResult:
    """Append files that are not yet loaded to a Parquet table partitioned by ``upload_date``.

    Previously loaded files are identified from the table itself. Files missing a make, country or price
    column are listed, with the rejection reason, in a report that each call overwrites.
    """
    spark = files.sparkSession
    table_path = f"{location}/records"
    report_path = f"{location}/left_out"
    new_files = files.withColumn("upload_date", day_of("uploaded_at"))
    if filesystem.exists(spark, table_path):
        existing = read_or_empty(
            spark, table_path, "upload_id bigint, upload_date date"
        )
        loaded_uploads = existing.filter(
            col("upload_date").isin(collect_distinct_days(files, "uploaded_at"))
        )
        new_files = lookup_join(
            new_files,
            loaded_uploads.select("upload_id").distinct(),
            ["upload_id"],
            "left_anti",
        )
    records = scan_by_name(
        new_files,
        schema,
        required=LANDING_SCHEMA.names,
        kept=("upload_id", "upload_date"),
    )
    write_partitioned(records, table_path, ["upload_date"], mode="append")
    rejected = find_rejected_files(files, LANDING_SCHEMA.names)
    rejected.write.mode("overwrite").parquet(report_path)
    return IngestionResult(
        read_or_empty(spark, table_path, records.schema),
        read_or_empty(spark, report_path, rejected.schema),
        table_path,
    )


def apply_quality_gate(
    listings: DataFrame, location: str, max_invalid_ratio: float = 0.25
) -> tuple[DataFrame, IngestionResult]:
    """Route whole uploads to a validated landing table or to quarantine. Also return the per-upload quality report."""
    quality_report = materialize(assess_uploads(listings, max_invalid_ratio))
    rejected_uploads = quality_report.filter(~col("accepted")).select(
        "upload_id", "accepted"
    )
    flagged_listings = lookup_join(
        listings, rejected_uploads, ["upload_id"], "left"
    ).fillna({"accepted": True})
    paths = write_split_by_condition(
        flagged_listings, location, col("accepted"), ("checked", "quarantine")
    )
    accepted, quarantined = (
        read_or_empty(listings.sparkSession, path, listings.schema) for path in paths
    )
    return quality_report, IngestionResult(accepted, quarantined, paths[0])
