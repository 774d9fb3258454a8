"""Sessionize each feed's CSV uploads into bursts of files sent in quick succession."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forecourt.operators.write_log import (
    BURST_GAP_SECONDS,
    FEED_KEYS,
    aggregate_partial_bursts,
    merge_bursts,
)
from forecourt.sinks.keyed_table import DELETED, KeyedTable
from forecourt.streaming.runner import run_available_now
from forecourt.workspace import materialize

SCHEMA = "bucket string, feed string, first_at timestamp_ntz, last_at timestamp_ntz, n_files bigint, total_bytes bigint"


def track_bursts(
    uploads: DataFrame, job_folder: str, gap_seconds: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Maintain one row per burst, including open bursts, and return the table.

    Spark's session windows either drop late rows or rewrite all sessions with every batch. Here new
    writes are merged into their feeds' stored bursts, so a late write can extend or merge existing bursts.
    """
    table = KeyedTable(
        uploads.sparkSession, f"{job_folder}/table", SCHEMA, [*FEED_KEYS, "first_at"]
    )

    def merge_batch(batch_df: DataFrame, batch: str) -> None:
        if table.has_merged(batch):
            return
        partial_bursts = aggregate_partial_bursts(batch_df, gap_seconds)
        existing = materialize(
            table.read(matching=partial_bursts.select(*FEED_KEYS).distinct())
        )
        merged = merge_bursts(existing.unionByName(partial_bursts), gap_seconds)
        joined = merged.join(
            existing.select(*table.keys, col("n_files").alias("n_before")),
            table.keys,
            "full",
        )
        changed = joined.filter(~col("n_files").eqNullSafe(col("n_before")))
        table.upsert(batch, changed.withColumn(DELETED, col("n_files").isNull()))

    run_available_now(uploads, job_folder, merge_batch)
    return table.read()
