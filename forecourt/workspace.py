"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from forecourt import filesystem
from forecourt.session import session_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# PySpark already compresses whole blocks on disk; also choosing a per-column encoding costs more than the scan.
_UNCOMPRESSED_CACHE_CONFIG = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir`` and make sure checkpoints can use it.

    Only a single-machine session falls back to a temporary folder when the setting is missing.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="forecourt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return filesystem.qualify_path(
        spark, f"{ensure_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and truncate its lineage with a reliable checkpoint."""
    ensure_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also collect the aggregates in ``metrics`` in the same pass."""
    observation = Observation()
    materialized = materialize(
        frame.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized, observation.get


@contextmanager
def held_on_disk(frame: DataFrame) -> Iterator[None]:
    """Persist ``frame`` to executor disk for all actions in the block, and unpersist it on exit.

    To free disk space, each action's shuffle files are removed when it ends. Partitions on a lost executor
    are recomputed. A DataFrame that is already cached is left unchanged.
    """
    if frame.storageLevel != StorageLevel.NONE:
        yield
        return
    with session_settings(
        frame.sparkSession, _UNCOMPRESSED_CACHE_CONFIG | _SHUFFLE_CLEANUP_CONFIG
    ):
        frame.persist(StorageLevel.DISK_ONLY)
        try:
            yield
        finally:
            frame.unpersist(blocking=True)


def store(frame: DataFrame, prefix: str) -> DataFrame:
    """Write ``frame`` to a Parquet table in the shared folder and read it back.

    Prefer this to :func:`materialize` for large intermediate results: readers can prune columns, and the
    upstream shuffle files are removed as soon as the table is written.
    """
    spark = frame.sparkSession
    folder = new_scratch_path(spark, prefix)
    with session_settings(spark, _SHUFFLE_CLEANUP_CONFIG):
        frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)
