"""Register databases and external tables in the Spark catalog.

Database names, table names and locations are passed to SQL only as parameters. Locations are fully
qualified first, because the catalog resolves relative paths against the warehouse directory.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import batched

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from forecourt import filesystem
from forecourt.config import JobConfig


def ensure_database(spark: SparkSession, config: JobConfig) -> None:
    """Create the job's database if it does not exist."""
    statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)"
    args = {"name": config.database}
    if config.database_path:
        statement += " LOCATION :location"
        args["location"] = filesystem.qualify_path(spark, config.database_path)
    spark.sql(statement, args=args)


def register_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType | None,
    source: str = "parquet",
    **options: str,
) -> None:
    """Register an external table at ``location``, replacing any existing definition without modifying data."""
    _drop_external_table(spark, name)
    spark.catalog.createTable(
        name,
        path=filesystem.qualify_path(spark, location),
        source=source,
        schema=schema,
        **options,
    )


def register_partitioned_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    partition_col: str,
    partitions: Sequence[str],
) -> None:
    """Like :func:`register_table`, but add only the given Parquet ``partitions``, which must be valid identifiers."""
    if not all(map(str.isidentifier, (partition_col, *partitions))):
        raise ValueError(f"Not valid partitions of {name}")
    _drop_external_table(spark, name)
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({schema.toNullable().toDDL()}) "
        f"USING parquet PARTITIONED BY ({partition_col}) LOCATION :location",
        args={"name": name, "location": filesystem.qualify_path(spark, location)},
    )
    for values in batched(partitions, 1_000):
        partition_specs = " ".join(
            f"PARTITION ({partition_col} = '{value}')" for value in values
        )
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD {partition_specs}", args={"name": name}
        )


def _drop_external_table(spark: SparkSession, name: str) -> None:
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} exists and is not an external table; replacing it could lose data"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})


@contextmanager
def default_database(spark: SparkSession, database: str) -> Iterator[None]:
    """Temporarily resolve unqualified table names against ``database``."""
    original_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(original_database)
