"""Shared helpers for reading and writing Parquet datasets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import StructType

from forecourt import filesystem
from forecourt.session import session_settings

_PARTITIONED_WRITE_SETTINGS = {
    # File open overhead dominates for small partitions, so even small datasets should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    # Each task writes few partitions. One open writer per partition buffers encoded rows instead of sorting raw ones.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .filter(lit(False))
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in struct_type))
    )


def read_or_empty(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet dataset in ``schema`` column order, or return an empty DataFrame if it does not exist."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not filesystem.exists(spark, location):
        return empty_frame(spark, struct_type)
    return spark.read.schema(struct_type).parquet(location).select(*struct_type.names)


def write_partitioned(
    df: DataFrame, location: str, partition_by: Sequence[str], mode: str = "error"
) -> None:
    """Write partitioned Parquet, rebalanced so that small partitions get one file and large ones span many tasks.

    ``overwrite`` replaces only the partitions present in ``df``, and only after all rows are written.
    """
    writer = (
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).mode(mode)
    )
    with session_settings(df.sparkSession, _PARTITIONED_WRITE_SETTINGS):
        writer.option("partitionOverwriteMode", "dynamic").parquet(location)


def write_split_by_condition(
    df: DataFrame, location: str, condition: Column, names: tuple[str, str]
) -> tuple[str, str]:
    """Write rows matching ``condition`` to one table and all other rows to a second; return both locations.

    Both are written in a single pass, so every row is in exactly one of them. Existing versions of the two
    tables are replaced only after all rows are written. Nothing else at ``location`` is modified.
    """
    labeled_df = df.withColumn("outcome", when(condition, names[0]).otherwise(names[1]))
    observation = Observation()
    observed_df = labeled_df.observe(
        observation, *(count_if(col("outcome") == name).alias(name) for name in names)
    )
    writer = observed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("outcome").parquet(f"{location}/rows")
    matched_path, unmatched_path = (f"{location}/rows/outcome={name}" for name in names)
    for name, path in zip(names, (matched_path, unmatched_path)):
        if not observation.get[name]:
            empty_frame(df.sparkSession, df.schema).write.mode("overwrite").parquet(
                path
            )
    return matched_path, unmatched_path
