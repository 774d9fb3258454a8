"""Streaming averages that retract a file's rows when a corrected file replaces it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    floor,
    inline,
    max_by,
    struct,
    when,
)

from forecourt.config import GROUP_KEYS
from forecourt.functions.prices import finite_or_null
from forecourt.operators.joins import lookup_join
from forecourt.operators.write_log import OBJECT_KEYS
from forecourt.sinks.keyed_table import KeyedTable
from forecourt.streaming.runner import run_available_now, write_batch_to_log
from forecourt.workspace import materialize

WRITES_SCHEMA = "upload_id bigint, bucket string, object_key string, uploaded_at timestamp_ntz, withdrawn_in string"
SNAPSHOT_SCHEMA = (
    "make string, country string, n_rows bigint, avg_price double, "
    "totals array<struct<magnitude: bigint, n_rows: bigint, price_sum: double>>"
)

_MAGNITUDE_BASE = 1000.0


def track_current_files(
    listings: DataFrame, uploads: DataFrame, job_folder: str
) -> DataFrame:
    """Maintain and return averages using only each object's latest write that has produced rows.

    Each upload's per-group subtotals are logged as they are added to the totals, so they can be
    subtracted when the upload is superseded. Totals are bucketed by order of magnitude, so retracting
    extreme prices cannot destroy the floating-point precision of ordinary ones.
    """
    spark = listings.sparkSession
    writes = KeyedTable(spark, f"{job_folder}/writes", WRITES_SCHEMA, ["upload_id"])
    snapshot = KeyedTable(spark, f"{job_folder}/table", SNAPSHOT_SCHEMA, GROUP_KEYS)

    def merge_batch(batch_df: DataFrame, batch: str) -> None:
        # The writes table is updated last, so that a replayed batch marks the same writes as superseded.
        if writes.has_merged(batch):
            return
        new_totals, log = write_batch_to_log(
            _aggregate_upload_totals(batch_df), f"{job_folder}/shares", batch
        )
        statuses = _mark_superseded_writes(
            uploads.join(new_totals.select("upload_id").distinct(), "upload_id"),
            writes,
            batch,
        )
        if not snapshot.has_merged(batch):
            snapshot.replace(
                batch,
                _apply_deltas(
                    snapshot.read(), _compute_deltas(new_totals, log, statuses, batch)
                ),
            )
        writes.upsert(batch, statuses)

    run_available_now(listings, job_folder, merge_batch)
    return snapshot.read().drop("totals")


def _aggregate_upload_totals(listings: DataFrame) -> DataFrame:
    """Aggregate totals per upload, group and magnitude. Rows without a finite price have a null magnitude."""
    price = finite_or_null(col("price"))
    magnitude = floor(F.log(_MAGNITUDE_BASE, F.abs(price) + 1))
    return listings.groupBy("upload_id", *GROUP_KEYS, magnitude.alias("magnitude")).agg(
        count("*").alias("n_rows"), F.sum(price).alias("price_sum")
    )


def _mark_superseded_writes(
    batch_writes: DataFrame, writes: KeyedTable, batch: str
) -> DataFrame:
    """Return all non-empty writes of the objects in ``batch_writes``, with the batch that superseded each, if any."""
    existing = writes.read(matching=batch_writes.select(*OBJECT_KEYS).distinct())
    versions = materialize(
        existing.unionByName(batch_writes, allowMissingColumns=True)
        .groupBy("upload_id", *OBJECT_KEYS, "uploaded_at")
        .agg(F.max("withdrawn_in").alias("withdrawn_in"))
    )
    overwritten_objects = (
        versions.groupBy(*OBJECT_KEYS)
        .agg(
            max_by("upload_id", struct("uploaded_at", "upload_id")).alias("latest_id"),
            count("*").alias("n"),
        )
        .filter(col("n") > 1)
    )
    withdrawn_in = coalesce(
        "withdrawn_in", when(col("upload_id") != col("latest_id"), batch)
    )
    return lookup_join(versions, overwritten_objects, OBJECT_KEYS, "left").withColumn(
        "withdrawn_in", withdrawn_in
    )


def _compute_deltas(
    new_totals: DataFrame, log: DataFrame, statuses: DataFrame, batch: str
) -> DataFrame:
    """Return the new totals of current writes and the negated earlier totals of writes superseded in this batch."""
    superseded = statuses.select("upload_id", "withdrawn_in").dropna()
    newly_superseded = superseded.filter(col("withdrawn_in") == batch)
    to_retract = lookup_join(
        log.filter(col("batch") != batch), newly_superseded, ["upload_id"], "left_semi"
    )
    retractions = to_retract.drop("batch").withColumns(
        {name: -col(name) for name in ("n_rows", "price_sum")}
    )
    return lookup_join(new_totals, superseded, ["upload_id"], "left_anti").unionByName(
        retractions
    )


def _apply_deltas(snapshot: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply the deltas to the snapshot, dropping totals and groups that have no rows left."""
    n_priced = F.sum(when(col("magnitude").isNotNull(), col("n_rows")))
    return (
        snapshot.select(*GROUP_KEYS, inline("totals"))
        .unionByName(deltas.drop("upload_id"))
        .groupBy(*GROUP_KEYS, "magnitude")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("price_sum").alias("price_sum"))
        .filter(col("n_rows") > 0)
        .groupBy(*GROUP_KEYS)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("price_sum") / n_priced).alias("avg_price"),
            collect_list(struct("magnitude", "n_rows", "price_sum")).alias("totals"),
        )
    )
