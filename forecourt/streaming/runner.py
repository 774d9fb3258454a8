"""Run streams with the available-now trigger and write their batches idempotently."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from forecourt.session import session_settings
from forecourt.sinks.keyed_table import KeyedTable
from forecourt.sinks.parquet import read_or_empty, write_partitioned

BatchHandler = Callable[[DataFrame, str], None]

_MAX_BATCH_BYTES = 1 << 40

# Without watermarks, state grows with the number of keys, so it is kept on disk rather than on the heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_available_now(
    stream: DataFrame,
    job_folder: str,
    handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Process all available data, calling ``handler`` with each micro-batch and its name, then stop.

    After a crash the last batch is replayed with the same rows and name. The checkpoint is stored
    in ``job_folder``; a job keeps its tables there too, since batch names are specific to the checkpoint.
    """
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{job_folder}/checkpoint"
    )
    writer = writer.trigger(availableNow=True).foreachBatch(
        lambda df, batch_id: handler(df, f"batch_{batch_id}")
    )
    with session_settings(stream.sparkSession, _STATE_STORE_CONFIG):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregate(
    aggregate: DataFrame, keys: list[str], job_folder: str
) -> DataFrame:
    """Upsert a streaming aggregation into a table, writing only the keys each batch changed, and return the table."""
    table = KeyedTable(
        aggregate.sparkSession,
        f"{job_folder}/table",
        aggregate.schema.toNullable().toDDL(),
        keys,
    )

    def upsert_batch(batch_df: DataFrame, batch: str) -> None:
        if table.has_merged(batch):
            # The rows are already stored, but the aggregation state only advances if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch, batch_df)

    run_available_now(aggregate, job_folder, upsert_batch, output_mode="update")
    return table.read()


def write_batch_to_log(
    df: DataFrame, location: str, batch: str, partition_by: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write a batch as one log partition; read back that partition, and the full log with a ``batch`` column.

    Filters on the ``partition_by`` column benefit from partition pruning.
    """
    partition_path = f"{location}/batch={batch}"
    if partition_by:
        write_partitioned(df, partition_path, [partition_by], mode="overwrite")
    else:
        df.write.mode("overwrite").parquet(partition_path)
    log_schema = StructType([*df.schema, StructField("batch", StringType())])
    spark = df.sparkSession
    return read_or_empty(spark, partition_path, df.schema), read_or_empty(
        spark, location, log_schema
    )


def replay_as_stream(df: DataFrame, staging_path: str) -> DataFrame:
    """Append rows to a Parquet staging folder and return the folder as a stream.

    Use this to backfill a job with historical data before it consumes live input.
    """
    df.write.mode("append").parquet(staging_path)
    reader = df.sparkSession.readStream.schema(df.schema).option(
        "maxBytesPerTrigger", _MAX_BATCH_BYTES
    )
    return reader.parquet(staging_path)
