"""Read the Parquet tables in a corpus directory with explicit schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from forecourt.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the third of documents whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (aliased to ``label``) from the labels table, excluding the holdout set."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", col(label_col).alias("label"))
    )
