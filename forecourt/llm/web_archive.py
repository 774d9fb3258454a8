"""Read and write WACZ packages: ZIP files with WARC files under ``archive/`` and CDXJ indexes under ``indexes/``.

Packages are read without extracting them. One task per package locates the members in the ZIP central directory
and converts the indexes to byte ranges within the package. The ranges are DataFrame rows, so they can be filtered
by URL, and they are repartitioned by size so that many tasks can read one large package in parallel.
"""

import hashlib
import json
import math
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    md5,
    nullif,
    regexp_replace,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt import filesystem
from forecourt.llm.batches import chunk_batches
from forecourt.llm.warc_records import (
    RESPONSE,
    REVISIT,
    format_record,
    format_index_line,
    parse_index_line,
    parse_record,
)
from forecourt.llm.zip_directory import STORED, list_members, iter_member_lines
from forecourt.operators.joins import lookup_join
from forecourt.sources.folder_io import resolve_filesystem
from forecourt.workspace import store

_WARC_NAME = "data.warc.gz"
_INDEX_PATH = "indexes/index.cdxj"
_PACKAGE_PROFILE = {"profile": "data-package", "wacz_version": "1.1.1"}
_INDEX_ENDINGS = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_READ_BYTES = 1 << 20
_INDEX_ROWS = 10_000

_RANGE_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "url": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "response_id": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_packages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record per (``page_id``, ``url``, ``html``) row, one package per task, and return the ``package`` paths.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the
    response and the rest become revisits. Null html is an empty payload, a null or empty URL is ``about:blank``,
    and null ids sort first. Duplicate rows produce duplicate records. Other columns are ignored.

    ``output_dir`` must be new or empty. Each package is renamed into place once complete, so task retries are safe.
    """
    spark, captured_at = pages.sparkSession, captured_at or datetime.now(UTC)
    output_dir = filesystem.qualify_path(spark, output_dir)
    if filesystem.has_files(spark, output_dir):
        raise FileExistsError(f"{output_dir} already holds files")
    filesystem.ensure_directory(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package = f"{output_dir}/pages-{TaskContext.get().partitionId():06}.wacz"
        _write_package(
            package,
            (
                row
                for chunk in chunk_batches(batches, "payload")
                for row in chunk.to_pylist()
            ),
            captured_at,
        )
        yield pa.record_batch({"package": [package]})

    return store(
        _assign_record_ids(pages, min_revisit_bytes).mapInArrow(
            write_partition, "package string"
        ),
        "packages",
    )


def find_packages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``.wacz`` and ``.zip`` files under ``input_dir`` as a ``package`` path column."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{wacz,zip}"
    )
    return reader.load(input_dir).select(col("path").alias("package"))


def read_index(packages: DataFrame) -> DataFrame:
    """Return the ``package``, ``url`` and byte range in the package (``offset``, ``length``) of each indexed record.

    The job fails if a package is corrupt or a WARC file is ZIP-compressed, which prevents range reads.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = (
            row
            for batch in batches
            for package in batch["package"].to_pylist()
            for row in _read_record_ranges(package)
        )
        for rows in batched(ranges, _INDEX_ROWS):
            yield pa.RecordBatch.from_pylist(rows, _RANGE_SCHEMA)

    repartitioned = packages.select("package").repartition(max(packages.count(), 1))
    return store(
        repartitioned.mapInArrow(read_partition, from_arrow_schema(_RANGE_SCHEMA)),
        "record-ranges",
    )


def read_records(ranges: DataFrame, task_bytes: int = 32 << 20) -> DataFrame:
    """Read and validate the records at the byte ranges from :func:`read_index`, about ``task_bytes`` per task.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``payload_digest``, and either the
    ``payload`` or, for a revisit, the ``response_id`` of the record that contains it.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for package, package_ranges in groupby(rows, itemgetter("package")):
            fs, path = resolve_filesystem(package)
            with fs.open_input_file(path) as file:
                for _, block_ranges in groupby(package_ranges, itemgetter("stretch")):
                    yield pa.RecordBatch.from_pylist(
                        _fetch_records(file, list(block_ranges)), _RECORD_SCHEMA
                    )

    n_bytes = ranges.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        math.ceil(n_bytes / task_bytes),
        ranges.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        ranges.select(
            "package",
            "offset",
            "length",
            floor(col("offset") / _READ_BYTES).alias("stretch"),
        )
        .repartition(n_partitions, "package", "stretch")
        .sortWithinPartitions("package", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def describe_captures(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url`` per record.

    For a revisit, ``payload_bytes`` and ``refers_to`` are its response's size and page id, or null if that is missing.
    """
    metadata = records.withColumn(
        "payload_bytes", F.length("payload").cast("bigint")
    ).drop("payload")
    metadata = store(metadata, "captures")
    record_type = col("record_type")
    responses = metadata.where(record_type == RESPONSE).select(
        col("record_id").alias("response_id"),
        col("page_id").alias("refers_to"),
        "payload_bytes",
    )
    revisits = metadata.where(record_type == REVISIT).drop("payload_bytes")
    revisits = lookup_join(revisits, responses.distinct(), ["response_id"], "left")
    captures = metadata.where(record_type != REVISIT).unionByName(
        revisits, allowMissingColumns=True
    )
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _assign_record_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``record_id`` and, for revisits, ``response_id``. Matches on SHA-256, as SHA-1 collisions can be forged."""
    record_hash = md5(to_json(struct("page_id", "url", "content")))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    records = (
        pages.select(
            "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
        )
        .withColumn("content", unhex(sha2("payload", 256)))
        .withColumn("record_id", record_id)
    )
    duplicate_payloads = (
        records.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            count("*").alias("n_pages"),
            F.max(struct("page_id", "record_id"))["record_id"].alias("response_id"),
        )
        .where(col("n_pages") > 1)
    )
    response_id = nullif("response_id", "record_id").alias("response_id")
    joined = lookup_join(records, duplicate_payloads, ["content"], "left")
    return joined.select("page_id", "url", "payload", "record_id", response_id)


def _write_package(
    package: str, pages: Iterable[dict[str, Any]], captured_at: datetime
) -> None:
    fs, path = resolve_filesystem(package)
    temp_path = f"{path}.{uuid.uuid4().hex}.unfinished"
    index_lines = []
    offset = 0
    digest = hashlib.sha256()
    with fs.open_output_stream(temp_path, None, _READ_BYTES) as stream, zipfile.ZipFile(
        stream, "w"
    ) as zip_file:
        with zip_file.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
            for page in pages:
                digest.update(record := format_record(page, captured_at))
                index_lines.append(
                    format_index_line(
                        page["url"], captured_at, _WARC_NAME, offset, len(record)
                    )
                )
                offset += warc.write(record)
        index = "".join(sorted(index_lines)).encode()
        zip_file.writestr(_INDEX_PATH, index, zipfile.ZIP_DEFLATED)
        resources = [
            _build_resource_entry(f"archive/{_WARC_NAME}", offset, digest.hexdigest()),
            _build_resource_entry(
                _INDEX_PATH, len(index), hashlib.sha256(index).hexdigest()
            ),
        ]
        zip_file.writestr(
            "datapackage.json", json.dumps(_PACKAGE_PROFILE | {"resources": resources})
        )
    fs.move(temp_path, path)


def _build_resource_entry(path: str, n_bytes: int, sha256: str) -> dict[str, Any]:
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{sha256}",
        "bytes": n_bytes,
    }


def _read_record_ranges(package: str) -> Iterator[dict[str, Any]]:
    fs, path = resolve_filesystem(package)
    with fs.open_input_file(path) as file:
        members = {member.name: member for member in list_members(file)}
        indexes = [
            name
            for name in members
            if name.startswith("indexes/") and name.endswith(_INDEX_ENDINGS)
        ]
        if not indexes:
            raise ValueError(f"{package} has no index")
        lines = (
            line
            for name in indexes
            for line in iter_member_lines(file, members[name])
            if not line.startswith(b"!")
        )
        for entry in map(parse_index_line, lines):
            warc = members.get(f"archive/{entry['filename']}")
            offset, length = int(entry["offset"]), int(entry["length"])
            if not warc or warc.method != STORED or offset + length > warc.length:
                raise ValueError(
                    f"{package} has no stored member {entry['filename']} with a record at {offset}"
                )
            yield {
                "package": package,
                "url": entry.get("url"),
                "offset": warc.offset + offset,
                "length": length,
            }


def _fetch_records(
    file: pa.NativeFile, ranges: list[dict[str, Any]]
) -> list[dict[str, Any]]:
    """Fetch and parse nearby records, coalescing their byte ranges into a single read."""
    base_offset = ranges[0]["offset"]
    bounds = [
        (row["offset"] - base_offset, row["offset"] - base_offset + row["length"])
        for row in ranges
    ]
    data = file.read_at(max(stop for _, stop in bounds), base_offset)
    return [parse_record(data[start:stop]) for start, stop in bounds]
