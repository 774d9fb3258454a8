"""A Parquet table with one row per key that supports batch upserts."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from forecourt import filesystem
from forecourt.operators.joins import filter_by_keys
from forecourt.sinks.parquet import empty_frame
from forecourt.workspace import materialize

DELETED = "is_deleted"


class Commit(NamedTuple):
    """A completed write: a snapshot of the table (``full``) or the rows changed by one batch (``delta``)."""

    number: int
    kind: str
    batch: str

    @property
    def folder(self) -> str:
        """The name of the commit's data directory."""
        return f"{self.number:08d}-{self.kind}-{self.batch}"


class KeyedTable:
    """A merge-on-read table with one directory per batch, committed by Spark's ``_SUCCESS`` marker.

    An interrupted write leaves the last committed version readable, and the directory names serve as the
    commit log. An upsert stores only changed rows; after ``max_deltas`` deltas the table is compacted into
    a full snapshot to bound read cost. Directories older than the latest snapshot are needed only for
    their names. Key comparisons are null-safe. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        max_deltas: int = 16,
    ):
        self.spark = spark
        self.location = location
        self.keys = list(keys)
        self.max_deltas = max_deltas
        self._stored_schema = StructType.fromDDL(
            f"{schema}, {DELETED} boolean, commit_no int"
        )
        self.columns = self._stored_schema.names[:-2]

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        name_parts = (
            name.split("-", 2)
            for name in filesystem.list_subdirs_containing(
                self.spark, self.location, "_SUCCESS"
            )
        )
        return [
            Commit(int(number), kind, batch_name)
            for number, kind, batch_name in name_parts
        ]

    def has_merged(self, batch_name: str) -> bool:
        """Return whether a batch with this name has already been committed."""
        _validate_batch_name(batch_name)
        return any(commit.batch == batch_name for commit in self.commits())

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``matching`` on all of its columns.

        Those columns must be keys, or values that never change for a key.
        """
        active_commits = _commits_since_last_full(self.commits())
        df = self._scan(active_commits)
        if active_commits and matching is not None:
            # A full key has at most one row per commit, so joining on it cannot be skewed.
            df = filter_by_keys(
                df, matching, skewed=not set(self.keys) <= set(matching.columns)
            )
        if len(active_commits) > 1:
            value_cols = (
                name for name in (*self.columns, DELETED) if name not in self.keys
            )
            df = df.groupBy(*self.keys).agg(
                *(max_by(name, "commit_no").alias(name) for name in value_cols)
            )
        return df.filter(~col(DELETED)).select(*self.columns)

    def replace(self, batch_name: str, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._write(
            Commit(len(self.commits()), "full", batch_name),
            df.withColumn(DELETED, lit(False)),
        )

    def upsert(self, batch_name: str, changes_df: DataFrame) -> None:
        """Insert or update one row per key. A row whose optional ``is_deleted`` is true deletes its key."""
        if DELETED not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED, lit(False))
        commits = self.commits()
        kind = (
            "delta"
            if 0 < len(_commits_since_last_full(commits)) <= self.max_deltas
            else "full"
        )
        if commits and kind == "full":
            changes_df = materialize(changes_df)
            unchanged_df = filter_by_keys(
                self.read(), changes_df.select(*self.keys), negate=True
            )
            changes_df = changes_df.select(*self.columns, DELETED).unionByName(
                unchanged_df.withColumn(DELETED, lit(False))
            )
        self._write(Commit(len(commits), kind, batch_name), changes_df)

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            return empty_frame(self.spark, self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(
            *(f"{self.location}/{c.folder}" for c in commits)
        )

    def _write(self, commit: Commit, df: DataFrame) -> None:
        _validate_batch_name(commit.batch)
        output_df = df.select(
            *self.columns, DELETED, lit(commit.number).alias("commit_no")
        ).to(self._stored_schema)
        writer = output_df.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.location}/{commit.folder}")


def _validate_batch_name(batch_name: str) -> None:
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", batch_name):
        raise ValueError(f"Not a valid batch name: {batch_name!r}")


def _commits_since_last_full(commits: Sequence[Commit]) -> Sequence[Commit]:
    return commits[
        max(
            (i for i, commit in enumerate(commits) if commit.kind == "full"), default=0
        ) :
    ]
