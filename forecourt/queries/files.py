"""Queries on the raw text of uploaded files."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.duplicates import find_duplicate_files
from forecourt.plans import discovery, ingestion
from forecourt.queries.scenario import RUN_DATE, create_scratch_config
from forecourt.sources.dialects import recover_records
from forecourt.sources.tables import read_table
from forecourt.sources.upload_folder import UploadFolder
from forecourt.workspace import new_scratch_path


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived files to an upload folder and load its CSV files into one typed table."""
    folder = UploadFolder(spark, new_scratch_path(spark, "uploads"))
    folder.restore(read_table(spark, data_dir, "upload_files"))
    result = ingestion.load_files(
        folder.read_csv_files(), new_scratch_path(spark, "landing")
    )
    return result.accepted.select("upload_id", "make", "country", "price")


def csv_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the files as the landing table and return the inferred column names and types."""
    return discovery.discover_landing_schema(
        read_table(spark, data_dir, "upload_files"),
        create_scratch_config(spark),
        RUN_DATE,
    )


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records and return the quarantined files and records with their rejection reasons."""
    files = read_table(spark, data_dir, "upload_files")
    result = ingestion.quarantine_records(files, new_scratch_path(spark, "validated"))
    return result.rejected.select("upload_id", "record_no", "reason")


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small files with differing headers into a columnar landing table."""
    files = read_table(spark, data_dir, "upload_files")
    return ingestion.compact_files(files, new_scratch_path(spark, "compacted")).accepted


def csv_dialect_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all records using each file's delimiter, column order and price format."""
    return recover_records(read_table(spark, data_dir, "upload_files"))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files uploaded under a different name and map each to its original."""
    return find_duplicate_files(read_table(spark, data_dir, "upload_files"))
