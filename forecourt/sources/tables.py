"""Read Parquet tables from a data directory using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "listings": (
        "upload_id bigint, uploaded_at timestamp_ntz, make string, country string, price double, "
        "listing_id bigint, model string, model_year int, mileage_km int, listed_at timestamp_ntz, remarks string"
    ),
    "upload_files": "upload_id bigint, object_key string, uploaded_at timestamp_ntz, body string",
    "uploads": "upload_id bigint, bucket string, object_key string, size_bytes bigint, uploaded_at timestamp_ntz",
    "upload_events": "event_id bigint, received_at timestamp_ntz, payload string",
    "price_summary": "make string, country string, avg_price double, ingest_date date",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
