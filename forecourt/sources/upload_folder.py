"""List, read and write files in the folder that feeds upload to.

Spark's file sources skip names that start with ``_`` or ``.``, hold the whole listing in one
process, and cannot split a CSV file that has line breaks inside quotes. Feeds choose their own
file names and sizes, so here the listing is a DataFrame and tasks fetch the bytes. Parsing is left to
:mod:`forecourt.sources.csv_files`.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    floor,
    get,
    last,
    lead,
    least,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    right,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt import filesystem
from forecourt.functions.object_keys import is_csv_key
from forecourt.sources.folder_io import Folder, folder_task
from forecourt.workspace import materialize_with_metrics

DEFAULT_BLOCK_BYTES = 16 << 20
DEFAULT_TASK_BYTES = 128 << 20
FOLDERS_PER_TASK = 1_000

FILE_SCHEMA = "path string, upload_id bigint, object_key string, size_bytes bigint, uploaded_at timestamp_ntz"

_OPENING_COST_BYTES = 64 << 10
_ID_TAG = r"\.upload_(-?[0-9]+)(?=(?:\.[^./]*)?\z)"
_MAX_NAME_CHARS = 48
_MAX_PATH_CHARS = 750


@dataclass(frozen=True)
class FileListing:
    """A file listing, materialized so that a retried task sees the same ``files``.

    ``largest`` is the maximum file size. ``cost_bytes`` is the total size plus a per-file open cost, so it is
    zero only for an empty listing.

    A listing is expanded from a single row, and Spark keeps that size estimate for it and everything derived from
    it. A plain join would broadcast them regardless of size: use :func:`~forecourt.operators.joins.sort_merge_join`.
    """

    files: DataFrame
    cost_bytes: int
    largest: int

    @classmethod
    def of(cls, files: DataFrame) -> Self:
        """Materialize ``files`` and collect size metrics. Requires at least the columns of :data:`FILE_SCHEMA`."""
        materialized, metrics = materialize_with_metrics(files, **_size_metrics())
        return cls(materialized, **metrics)


def reading_cost() -> Column:
    """Return a file's contribution to :attr:`FileListing.cost_bytes`."""
    return col("size_bytes") + _OPENING_COST_BYTES


def shard_for_path(n_shards: int) -> Column:
    """Return a file's shard index. Shards are ranges of the path hash, so finer shards nest in coarser ones."""
    return shiftright(shiftrightunsigned(xxhash64("path"), 33) * n_shards, 31)


class UploadFolder:
    """An upload folder, exposed as rows of ``upload_id``, ``object_key``, ``uploaded_at`` and ``body``.

    Files restored from an archive keep their id and key. For other files the key is the path, and the id is a hash
    of the path and modification time.

    A file larger than ``block_bytes`` is split into several rows, each holding comma-separated text with the file's
    header, so a large upload is read in parallel; all but the first are marked as ``continued``. Pass ``None``
    to get exactly one row per file, for jobs that number records, compare contents or detect dialects. Each task
    reads about ``task_bytes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        block_bytes: int | None = DEFAULT_BLOCK_BYTES,
        task_bytes: int = DEFAULT_TASK_BYTES,
    ):
        self.spark = spark
        self.location = filesystem.qualify_path(spark, location)
        self.block_bytes = block_bytes
        self.task_bytes = task_bytes

    def list_csv_files(self) -> FileListing:
        """Recursively list all CSV files, including hidden ones.

        Folders are listed in parallel one level at a time, then the sidecar label files are read in parallel.
        """
        schema = StructType.fromDDL(
            f"{FILE_SCHEMA}, is_folder boolean, has_label boolean"
        )
        tagged_id = regexp_extract("path", _ID_TAG, 1).try_cast("long")
        id_columns = {
            "upload_id": coalesce(
                "upload_id", tagged_id, xxhash64("path", "uploaded_at")
            ),
            "object_key": coalesce("object_key", regexp_replace("path", _ID_TAG, "")),
        }
        is_csv = is_csv_key(col("object_key"))
        folders = self.spark.sql("SELECT '' AS path")
        levels = []
        cost_bytes = 0
        largest = 0
        n_labels = 0
        while True:
            entries, metrics = materialize_with_metrics(
                self._in_tasks(folders, Folder.expand, schema)
                .withColumns(id_columns)
                .where(col("is_folder") | col("has_label") | is_csv),
                n_folders=count_if("is_folder"),
                n_labels=count_if("has_label"),
                **_size_metrics(),
            )
            levels.append(entries.where(~col("is_folder")).drop("is_folder"))
            cost_bytes = cost_bytes + metrics["cost_bytes"]
            largest = max(largest, metrics["largest"])
            n_labels += metrics["n_labels"]
            if not metrics["n_folders"]:
                break
            n_tasks = min(
                self._n_tasks(metrics["n_folders"] / FOLDERS_PER_TASK),
                metrics["n_folders"],
            )
            folders = (
                entries.where("is_folder").select("path").repartition(n_tasks, "path")
            )

        files = reduce(lambda a, b: a.union(b), levels)
        unlabelled, labelled = (
            files.where(col("has_label") == flag).drop("has_label")
            for flag in (False, True)
        )
        if not n_labels:
            return FileListing(unlabelled, cost_bytes, largest)
        repartitioned = labelled.repartition(
            self._n_tasks(n_labels * _OPENING_COST_BYTES / self.task_bytes), "path"
        )
        resolved = self._in_tasks(
            repartitioned, Folder.read_label, StructType.fromDDL(FILE_SCHEMA)
        ).withColumns(id_columns)
        return FileListing.of(unlabelled.union(resolved.where(is_csv)))

    def list_again(self, files: DataFrame) -> FileListing:
        """Rebuild an earlier listing, refreshing it if any file must be split, which needs the current size."""
        listing = FileListing.of(files)
        if not self._needs_blocks(listing):
            return listing
        repartitioned = listing.files.repartition(
            self._n_tasks(listing.cost_bytes / self.task_bytes), "path"
        )
        return FileListing.of(
            self._in_tasks(repartitioned, Folder.look_again, files.schema)
        )

    def read_csv_files(self) -> DataFrame:
        """Read the text of all CSV files currently in the folder."""
        return self.read(self.list_csv_files())

    def read(self, listing: FileListing) -> DataFrame:
        """Read the listed files, adding ``body`` and ``continued``. A file deleted since listing has a null body."""
        n_tasks = self._n_tasks(listing.cost_bytes / self.task_bytes)
        size = col("size_bytes")
        blocks = listing.files.withColumns({"start": lit(0).cast("long"), "stop": size})
        if self._needs_blocks(listing):
            is_large = size > self.block_bytes
            blocks = blocks.where(~is_large).unionByName(
                self._cut_between_records(blocks.where(is_large), n_tasks)
            )
        contents = self._in_tasks(
            self._spread(blocks, n_tasks),
            Folder.read,
            _extend_schema(blocks, "body binary"),
        )
        body = make_valid_utf8(col("body").cast("string"))
        return contents.withColumns({"body": body, "continued": col("start") > 0}).drop(
            "start", "stop"
        )

    def restore(self, files: DataFrame) -> None:
        """Restore archived files to the folder, each under its key with its upload id in the file name."""
        needs_label = regexp_replace("path", _ID_TAG, "") != col("object_key")
        self._write(files, stored_path(col("upload_id")), needs_label)

    def put(self, files: DataFrame) -> None:
        """Write at most one file per key, overwriting any file that an earlier call wrote under that key."""
        self._write(files, stored_path(xxhash64("object_key")), lit(True))

    def _write(self, files: DataFrame, path: Column, needs_label: Column) -> None:
        filesystem.ensure_directory(self.spark, self.location)
        label = when(needs_label, to_json(struct("upload_id", "object_key"))).alias(
            "label"
        )
        to_write = files.withColumn("path", path).select(
            "path", label, col("body").cast("binary")
        )
        self._in_tasks(
            to_write, Folder.write, to_write.select("path").schema
        ).write.format("noop").mode("append").save()

    def _cut_between_records(self, files: DataFrame, n_tasks: int) -> DataFrame:
        """Split files at unquoted line breaks, combining block summaries from :mod:`~forecourt.sources.csv_blocks`."""
        start_offsets = sequence("start", col("stop") - 1, lit(self.block_bytes))
        ranges = files.withColumn("start", explode(start_offsets)).withColumn(
            "stop", least("stop", col("start") + self.block_bytes)
        )
        summary_schema = _extend_schema(
            files,
            "cuts array<bigint>, flips bigint, resets boolean, has_quotes boolean",
        )
        file_window = Window.partitionBy("path").orderBy("start")
        preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
        remaining = file_window.orderBy(desc("start"))
        flips_at_reset = last(
            when(col("resets"), col("flips_before")), ignorenulls=True
        ).over(preceding)
        # An unclosed quote is treated as literal text.
        in_quotes = when(
            F.max("has_quotes").over(remaining),
            (col("flips_before") - zeroifnull(flips_at_reset)) % 2,
        )
        split_offset = when(col("start") == 0, 0).otherwise(
            get("cuts", zeroifnull(in_quotes).cast("int"))
        )
        return (
            self._in_tasks(
                self._spread(ranges, n_tasks), Folder.inspect, summary_schema
            )
            .withColumn("flips_before", F.sum("flips").over(file_window) - col("flips"))
            .withColumn("start", split_offset)
            .where(col("start") < col("size_bytes"))
            .withColumn("stop", coalesce(lead("start").over(file_window), "size_bytes"))
            .select(*files.columns)
        )

    def _needs_blocks(self, listing: FileListing) -> bool:
        return self.block_bytes is not None and listing.largest > self.block_bytes

    def _n_tasks(self, min_tasks: float) -> int:
        return max(math.ceil(min_tasks), self.spark.sparkContext.defaultParallelism)

    def _spread(self, blocks: DataFrame, n_tasks: int) -> DataFrame:
        """Repartition with an explicit count, or Spark would coalesce these small but I/O-heavy rows into one task."""
        block_index = floor(col("start") / (self.block_bytes or 1))
        return blocks.repartitionById(
            n_tasks, ((shard_for_path(n_tasks) + block_index) % n_tasks).cast("int")
        )

    def _in_tasks(
        self, df: DataFrame, method: Callable, schema: StructType, **options: Any
    ) -> DataFrame:
        return df.mapInArrow(
            folder_task(self.location, method, to_arrow_schema(schema), **options),
            schema,
        )


def stored_path(tag: Column) -> Column:
    """Build the storage path for ``object_key``: with tag 7, ``feed/stock.csv`` becomes ``feed/stock.upload_7.csv``.

    An object store allows keys that a file system does not. Since the tag keeps paths unique, overlong
    names and paths can be truncated, and empty or dot-only names, which could allow path traversal,
    replaced. The original key is then stored in a sidecar label file.
    """
    key = translate("object_key", "\0", "_")
    extension_pattern = r"\.[A-Za-z0-9]{1,8}\z"
    stem = right(regexp_replace(key, extension_pattern, ""), lit(_MAX_PATH_CHARS))
    stem = regexp_replace(stem, r"(?<![^/])\.*+(?![^/])", "_")
    stem = regexp_replace(stem, rf"([^/]{{{_MAX_NAME_CHARS}}})[^/]++", "$1")
    return concat(stem, lit(".upload_"), tag, regexp_extract(key, extension_pattern, 0))


def _size_metrics() -> dict[str, Column]:
    return {
        "cost_bytes": zeroifnull(F.sum(reading_cost())),
        "largest": zeroifnull(F.max("size_bytes")),
    }


def _extend_schema(df: DataFrame, ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(ddl)])
