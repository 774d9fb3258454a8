"""The landing table: typed records incrementally synced from an upload folder."""

import logging
import math
import uuid
import zlib
from dataclasses import replace
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, format_string, lit, when
from pyspark.sql.types import StructType

from forecourt import filesystem
from forecourt.config import GROUP_KEYS, JobConfig
from forecourt.operators.joins import lookup_join, sort_merge_join
from forecourt.sinks.catalog import ensure_database, register_partitioned_table
from forecourt.sinks.keyed_table import KeyedTable
from forecourt.sinks.parquet import empty_frame
from forecourt.sources.csv_files import (
    LANDING_SCHEMA,
    REJECTION_COLUMNS,
    scan_with_rejections,
)
from forecourt.sources.upload_folder import (
    FILE_SCHEMA,
    FileListing,
    UploadFolder,
    reading_cost,
    shard_for_path,
)

log = logging.getLogger(__name__)

DEFAULT_CHUNK_BYTES = 4 << 30

_WRITE = ["path", "upload_id", "object_key", "size_bytes", "uploaded_at"]
_ORIGIN = ("upload_id", "object_key", "uploaded_at", "loaded_on", "chunk")
_REPORT_SCHEMA = "upload_id bigint, object_key string, loaded_on date, reason string, refused_header string"
_LOADED, _REFUSED = "loaded", "refused"
_MAX_SMALL_CHUNKS = 64


class LandingTable:
    """A table partitioned into chunks of about ``chunk_bytes`` of CSV, with a manifest mapping files to chunks.

    A sync parses only new and modified files. If a chunk contains rows from a modified or deleted file, its remaining
    rows are copied to a new chunk. Data files are immutable and the new manifest is committed last, so a failed
    sync leaves the previous version intact. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        config: JobConfig,
        chunk_bytes: int = DEFAULT_CHUNK_BYTES,
    ):
        self.spark = spark
        self.config = config
        self.chunk_bytes = chunk_bytes
        self.location = filesystem.qualify_path(spark, config.require("landing_path"))
        manifest_schema = f"{FILE_SCHEMA}, loaded_on date, chunk string"
        self._manifest = KeyedTable(
            spark, f"{self.location}/manifest", manifest_schema, ["path"]
        )

    def read(self) -> DataFrame:
        """Return each record with its source file's upload ID, object key, upload time and ``loaded_on`` date."""
        return self.spark.table(self.config.landing_name)

    def refused(self) -> DataFrame:
        """Return each rejected file with its full object key, rejection ``reason`` and actual header."""
        return self._scan(
            _REFUSED, list(self._chunk_sizes()), StructType.fromDDL(_REPORT_SCHEMA)
        ).distinct()

    def sync(
        self,
        folder: UploadFolder,
        day: date,
        schema: StructType = LANDING_SCHEMA,
        by_name: bool = False,
        listing: FileListing | None = None,
    ) -> None:
        """Sync the table with the folder, or with a ``listing`` of it, and register it in the catalog.

        Fields map to ``schema`` by position unless ``by_name`` is set. If either argument differs from the last sync,
        all files are reloaded.
        """
        layout_id = f"layout_{zlib.crc32(f'{by_name} {schema.json()}'.encode())}"
        load_id = uuid.uuid4().hex[:12]
        same_layout = [commit.batch for commit in self._manifest.commits()[-1:]] == [
            layout_id
        ]
        unchanged_df, pending, stale_df = self._compare(
            listing or folder.list_csv_files(), day, same_layout
        )
        chunk_mapping = self._plan_moves(stale_df, load_id) if same_layout else {}

        chunk = format_string(
            f"new_{load_id}_%s",
            shard_for_path(math.ceil(pending.cost_bytes / self.chunk_bytes)),
        )
        pending = replace(pending, files=pending.files.withColumn("chunk", chunk))
        df = scan_with_rejections(
            folder.read(pending), schema, _ORIGIN, GROUP_KEYS if by_name else None
        )
        df = df.toDF(
            *_ORIGIN,
            *REJECTION_COLUMNS,
            *(_escape_reserved_name(name, schema) for name in schema.names),
        )
        if chunk_mapping:
            mapping_df = self.spark.createDataFrame(
                chunk_mapping.items(), "chunk string, new_chunk string"
            )
            retained_df = lookup_join(
                self._stored(list(chunk_mapping), df.schema),
                stale_df.select(*_ORIGIN),
                _ORIGIN,
                "left_anti",
            )
            df = df.unionByName(_reassign_chunks(retained_df, mapping_df))
            unchanged_df = _reassign_chunks(unchanged_df, mapping_df)
        if chunk_mapping or pending.cost_bytes or not same_layout:
            self._write(df)
            self._manifest.replace(layout_id, unchanged_df.unionByName(pending.files))
        self._register(df.drop(*REJECTION_COLUMNS).schema, list(self._chunk_sizes()))

    def attach(self) -> None:
        """Register previously synced data in the current session's catalog."""
        chunks = list(self._chunk_sizes())
        if paths := self._folders(_LOADED, chunks):
            stored_df = self.spark.read.parquet(paths[0]).drop(*REJECTION_COLUMNS)
            self._register(stored_df.withColumn("chunk", lit("")).schema, chunks)

    def _compare(
        self, listing: FileListing, day: date, same_layout: bool
    ) -> tuple[DataFrame, FileListing, DataFrame]:
        """Diff ``listing`` against the manifest, returning unchanged files, files to load and stale entries."""
        manifest_df = self._manifest.read()
        if not self._manifest.commits():
            return (
                manifest_df,
                replace(listing, files=listing.files.withColumn("loaded_on", lit(day))),
                manifest_df,
            )
        current_df = sort_merge_join(listing.files, manifest_df, _WRITE, "left")
        current_df = current_df.withColumn("loaded_on", coalesce("loaded_on", lit(day)))
        stale_df = sort_merge_join(manifest_df, listing.files, _WRITE, "left_anti")
        is_unchanged = col("chunk").isNotNull() & lit(same_layout)
        return (
            current_df.filter(is_unchanged),
            FileListing.of(current_df.filter(~is_unchanged)),
            stale_df,
        )

    def _chunk_sizes(self) -> dict[str, int]:
        return dict(
            self._manifest.read().groupBy("chunk").agg(F.sum(reading_cost())).collect()
        )

    def _plan_moves(self, stale_df: DataFrame, load_id: str) -> dict[str, str]:
        """Map each chunk with stale rows to a new chunk. Small chunks are also compacted once there are too many."""
        sizes = self._chunk_sizes()
        to_rewrite = {
            row.chunk for row in stale_df.select("chunk").distinct().collect()
        }
        small_chunks = {
            chunk
            for chunk, size in sizes.items()
            if size * _MAX_SMALL_CHUNKS < self.chunk_bytes
        }
        to_rewrite = sorted(
            to_rewrite | small_chunks
            if len(small_chunks) > _MAX_SMALL_CHUNKS
            else to_rewrite
        )
        offsets = accumulate((sizes[chunk] for chunk in to_rewrite), initial=0)
        return {
            chunk: f"moved_{load_id}_{offset // self.chunk_bytes}"
            for chunk, offset in zip(to_rewrite, offsets)
        }

    def _write(self, df: DataFrame) -> None:
        observation = Observation()
        labeled_df = df.withColumn(
            "outcome", when(col("reason").isNull(), _LOADED).otherwise(_REFUSED)
        )
        writer = labeled_df.observe(
            observation, count("reason").alias("n_refused")
        ).write.mode("append")
        writer.partitionBy("outcome", "chunk").parquet(f"{self.location}/rows")
        if observation.get["n_refused"]:
            log.warning(
                "Some CSV files were refused: see %s/rows/outcome=%s",
                self.location,
                _REFUSED,
            )

    def _folders(self, outcome: str, chunks: list[str]) -> list[str]:
        paths = (
            f"{self.location}/rows/outcome={outcome}/chunk={chunk}" for chunk in chunks
        )
        return [path for path in paths if filesystem.exists(self.spark, path)]

    def _scan(self, outcome: str, chunks: list[str], schema: StructType) -> DataFrame:
        if not (paths := self._folders(outcome, chunks)):
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.location}/rows"
        )
        return reader.parquet(*paths).to(schema.toNullable())

    def _stored(self, chunks: list[str], schema: StructType) -> DataFrame:
        return self._scan(_LOADED, chunks, schema).union(
            self._scan(_REFUSED, chunks, schema)
        )

    def _register(self, schema: StructType, chunks: list[str]) -> None:
        location = f"{self.location}/rows/outcome={_LOADED}"
        ensure_database(self.spark, self.config)
        register_partitioned_table(
            self.spark, self.config.landing_name, location, schema, "chunk", chunks
        )


def _escape_reserved_name(name: str, schema: StructType) -> str:
    """Append underscores to a reserved column name until it no longer collides with another column."""
    reserved_names = (*_ORIGIN, *REJECTION_COLUMNS, "outcome", "new_chunk")
    escaped_name = name
    while escaped_name in reserved_names or (
        escaped_name != name and escaped_name in schema.names
    ):
        escaped_name += "_"
    return escaped_name


def _reassign_chunks(df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    reassigned_df = lookup_join(df, mapping_df, ["chunk"], "left").withColumn(
        "chunk", coalesce("new_chunk", "chunk")
    )
    return reassigned_df.drop("new_chunk")
