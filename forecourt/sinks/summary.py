"""Snapshot history stored as an external Parquet table partitioned by run date."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from forecourt import filesystem
from forecourt.config import JobConfig
from forecourt.operators.calendar import collect_distinct_days
from forecourt.sinks.catalog import ensure_database
from forecourt.sinks.parquet import write_partitioned
from forecourt.sources.tables import SCHEMAS

COLUMNS = ("make", "country", "avg_price", "ingest_date")


class SummaryTable:
    """The summary table for a deployment. Plain Parquet has no locking, so run one writer at a time.

    The constructor creates the database and table if they do not exist and recovers partitions from
    the table location, so the history survives the loss of the catalog entry.

    Writes go directly to the location rather than through ``insertInto``, which would delete all other
    dates unless the session has dynamic partition overwrite enabled.
    """

    def __init__(self, spark: SparkSession, config: JobConfig):
        self.spark = spark
        self.name = config.summary_name
        self.location = filesystem.qualify_path(spark, config.summary_path)
        ensure_database(spark, config)
        if spark.catalog.tableExists(self.name):
            self._check_location()
        else:
            filesystem.ensure_directory(spark, self.location)
            self._sql(
                f"CREATE TABLE IDENTIFIER(:name) ({SCHEMAS['price_summary']}) "
                "USING parquet PARTITIONED BY (ingest_date) LOCATION :location",
                location=self.location,
            )
        self._attach_partitions()

    def read(self) -> DataFrame:
        """Return all snapshots. Filter on ``ingest_date`` for partition pruning."""
        return self.spark.table(self.name)

    def snapshot(self, ingest_date: date) -> DataFrame:
        """Return the snapshot for ``ingest_date``."""
        return self.read().filter(col("ingest_date") == ingest_date)

    def dates(self) -> list[date]:
        """Return the sorted dates of all non-empty partitions."""
        return collect_distinct_days(self.read(), "ingest_date")

    def previous_date(self, run_date: date) -> date | None:
        """Return the date of the latest non-empty partition before ``run_date``, without a full table scan."""
        partitions = self._sql("SHOW PARTITIONS IDENTIFIER(:name)").collect()
        days = sorted(
            (date.fromisoformat(row.partition.partition("=")[2]) for row in partitions),
            reverse=True,
        )
        return next(
            (
                day
                for day in days
                if day < run_date and not self.snapshot(day).isEmpty()
            ),
            None,
        )

    def initialize(self, snapshots: DataFrame) -> bool:
        """Load ``snapshots`` if the table is empty. Otherwise leave it unchanged and return False."""
        is_empty = self.previous_date(date.max) is None
        if is_empty:
            self.append(snapshots)
        return is_empty

    def append(self, snapshots: DataFrame) -> None:
        """Append rows without rewriting existing files."""
        write_partitioned(
            snapshots.select(*COLUMNS), self.location, ["ingest_date"], mode="append"
        )
        self._attach_partitions()

    def replace_dates(self, snapshots: DataFrame) -> None:
        """Overwrite the date partitions present in ``snapshots``. A failed write leaves the table unchanged."""
        write_partitioned(
            snapshots.select(*COLUMNS), self.location, ["ingest_date"], mode="overwrite"
        )
        self._attach_partitions()

    def overwrite(self, averages: DataFrame, ingest_date: date) -> None:
        """Overwrite the ``ingest_date`` partition with ``averages``. Empty input clears the partition."""
        write_metrics = Observation()
        snapshot = averages.withColumn("ingest_date", lit(ingest_date)).select(*COLUMNS)
        writer = snapshot.observe(
            write_metrics, count("*").alias("n_rows")
        ).write.partitionBy("ingest_date")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.location
        )
        partition_spec = f"PARTITION (ingest_date = '{ingest_date.isoformat()}')"
        if write_metrics.get["n_rows"]:
            self._sql(
                f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {partition_spec}"
            )
        else:
            self._sql(
                f"INSERT OVERWRITE IDENTIFIER(:name) {partition_spec} SELECT NULL, NULL, NULL WHERE false"
            )
        self.spark.catalog.refreshTable(self.name)

    def _attach_partitions(self) -> None:
        self.spark.catalog.recoverPartitions(self.name)

    def _check_location(self) -> None:
        details = self._sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)").collect()
        catalog_location = next(
            row.data_type for row in details if row.col_name == "Location"
        )
        if filesystem.qualify_path(self.spark, catalog_location) != self.location:
            raise ValueError(
                f"{self.name} is registered at {catalog_location}, not at {self.location}"
            )

    def _sql(self, statement: str, **args: str) -> DataFrame:
        return self.spark.sql(statement, args={"name": self.name, **args})
