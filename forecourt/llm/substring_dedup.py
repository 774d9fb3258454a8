"""Exact substring deduplication of long passages using a sparse suffix array.

A full suffix array would be many times the size of the corpus. Instead, each window of ``min_length`` bytes
gets a content-defined anchor: its minimizer, the substring with the smallest hash. Identical windows have the
same anchor, so only suffixes at anchors are needed, and they can be partitioned by anchor hash. Adjacent
windows usually share an anchor and are shuffled as one text segment; segments with a unique anchor are skipped.
Each task sorts its suffixes with :mod:`forecourt.llm.suffix_sort` and compares adjacent ones to find duplicates.

Bucket sizes are bounded to fit in a task. Identical segments are sorted once. In a bucket with too many distinct
segments, they are split into segments of fewer windows and rebucketed by the longer substring those windows share.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from forecourt.llm.batches import chunk_batches, run_bounds, rebatch_by_group
from forecourt.llm.hashing import DEFAULT_HASH_BASE, PrefixHashes
from forecourt.llm.suffix_sort import find_repeats_around_anchors
from forecourt.workspace import store

# The text hash distinguishes rows with duplicate or null ids.
_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_DOCUMENT_DDL = "doc_id bigint, text_hash bigint"
_SPAN_COLUMNS = [*_DOCUMENT_KEYS, "start", "stop"]

_WINDOW_BATCH_SIZE = 1 << 16
_POSITION_BITS = 24
_SEGMENTS_PER_SORT = 2_000
_NARROWING = 20


def remove_repeated_passages(
    docs: DataFrame, min_length: int = 400, max_bucket: int = 5_000
) -> DataFrame:
    """Remove from ``text`` every substring of at least ``min_length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, even if they overlap or are in the same document; matches never cross documents.
    Returns one row per row of ``docs``, with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as
    UTF-8 byte offsets, and the ``kept`` bytes, which may begin or end inside a multi-byte character.

    Null text is treated as empty. Rows with duplicate or null ids are separate documents, so a repeated row counts
    as a duplicate. Other columns are ignored. ``max_bucket`` limits the number of segments sorted per bucket and
    does not affect the result.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"),
        xxhash64("text").alias("text_hash"),
        coalesce("text", lit("")).cast("binary").alias("text"),
    )
    anchors = store(_find_anchors(texts, min_length), "anchors")
    periodic_spans = (
        anchors.filter(col("run_stop") > col("stop"))
        .select(*_DOCUMENT_KEYS, "start", "run_stop")
        .toDF(*_SPAN_COLUMNS)
    )
    span_dfs = [periodic_spans]
    segments = store(_extract_candidate_segments(texts, anchors), "pieces")
    width = min_length
    while not segments.isEmpty():
        distinct = store(_deduplicate_segments(segments), "distinct-pieces")
        # Single-window segments are bucketed by their full text, so they only share a bucket on a hash collision.
        is_oversized = (col("count") > max_bucket) & lit(width > 1)
        oversized = store(
            distinct.groupBy("bucket").count().filter(is_oversized), "crowded-buckets"
        )
        matches = _find_suffix_matches(
            distinct.join(oversized, "bucket", "left_anti"), min_length
        )
        span_dfs.append(
            store(matches.union(_find_duplicate_segments(segments, distinct)), "spans")
        )
        width = max(1, width // _NARROWING)
        segments = store(
            _rebucket_segments(
                distinct.join(oversized, "bucket", "left_semi"), min_length, width
            ),
            "pieces",
        )
    return _remove_spans(texts, reduce(lambda a, b: a.union(b), span_dfs))


def _find_anchors(texts: DataFrame, min_length: int) -> DataFrame:
    """Return one row per run of windows that share an anchor, with its ``start``, ``stop`` and anchor offset.

    In periodic text, the same segment repeats consecutively. Only the first occurrence is emitted, with
    ``run_stop`` set to the end of the last.
    """

    def find_partition_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            contents = chunk["text"].to_pylist()
            bounds = np.cumsum([0, *map(len, contents)])
            data = b"".join(contents)
            for offset in range(0, len(data) - min_length + 1, _WINDOW_BATCH_SIZE):
                block = data[offset : offset + _WINDOW_BATCH_SIZE + min_length - 1]
                doc_indices, columns = _find_anchor_runs(
                    block, bounds - offset, min_length
                )
                yield pa.record_batch(
                    {name: chunk[name].take(doc_indices) for name in _DOCUMENT_KEYS}
                    | columns
                )

    schema = f"{_DOCUMENT_DDL}, bucket bigint, anchor bigint, start bigint, stop bigint, run_stop bigint"
    return texts.filter(length("text") >= min_length).mapInArrow(
        find_partition_anchors, schema
    )


def _find_anchor_runs(
    data: bytes, bounds: np.ndarray, min_length: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each run's document index and :func:`_find_anchors` columns. Documents start at ``bounds`` in ``data``."""
    anchor_length = max(1, min_length // 3)
    hashes = PrefixHashes(np.frombuffer(data, np.uint8)).of_windows(
        anchor_length
    ) * np.uint64(DEFAULT_HASH_BASE)
    minimizers = _sliding_argmin(hashes, min_length - anchor_length + 1)
    doc_edges = np.concatenate((bounds, bounds - min_length + 1)).clip(
        0, len(minimizers)
    )
    splits = np.union1d(run_bounds(minimizers), doc_edges)
    doc_indices = np.searchsorted(bounds, splits[:-1], "right") - 1
    in_doc = splits[1:] + min_length - 1 <= bounds[doc_indices + 1]
    doc_indices = doc_indices[in_doc]
    starts = splits[:-1][in_doc]
    stops = splits[1:][in_doc] + min_length - 1
    anchors = minimizers[starts]

    is_run_start = np.ones(len(starts) + 1, bool)
    candidates = np.flatnonzero(
        (np.diff(hashes[anchors]) == 0) & (np.diff(doc_indices) == 0)
    )
    pair_bounds = zip(
        *(
            edge[indices].tolist()
            for indices in (candidates, candidates + 1)
            for edge in (starts, stops)
        )
    )
    is_run_start[candidates + 1] = [
        data[a:b] != data[c:d] for a, b, c, d in pair_bounds
    ]
    first_indices = np.flatnonzero(is_run_start)
    first_indices, last_indices = first_indices[:-1], first_indices[1:] - 1
    doc_starts = bounds[doc_indices[first_indices]]
    return doc_indices[first_indices], {
        "bucket": hashes[anchors[first_indices]].view(np.int64),
        "anchor": (anchors - starts)[first_indices],
        "start": starts[first_indices] - doc_starts,
        "stop": stops[first_indices] - doc_starts,
        "run_stop": stops[last_indices] - doc_starts,
    }


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of ``width`` hashes, comparing only the high bits. Ties go to the first."""
    minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        minima = np.minimum(minima[:-shift], minima[shift:])
        covered = covered + shift
    return (minima & (1 << _POSITION_BITS) - 1).view(np.int64)


def _with_collected_items(
    texts: DataFrame, rows: DataFrame, item_col: Column, how: str
) -> DataFrame:
    """Collect the distinct ``item_col`` values in ``rows`` per document and join them to ``texts`` as ``items``."""
    items = rows.groupBy(struct(*_DOCUMENT_KEYS).alias("document")).agg(
        collect_set(item_col).alias("items")
    )
    return texts.withColumn("document", struct(*_DOCUMENT_KEYS)).join(
        items, "document", how
    )


def _extract_candidate_segments(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Extract the text segment for each run of windows whose anchor occurs more than once."""
    shared_buckets = anchors.groupBy("bucket").count().filter(col("count") > 1)
    candidates = anchors.join(shared_buckets, "bucket", "left_semi")
    with_candidates = _with_collected_items(
        texts, candidates, struct("start", "stop", "bucket", "anchor"), "inner"
    )
    runs = with_candidates.select(*_DOCUMENT_KEYS, "text", inline(sort_array("items")))
    return _slice_segments(runs, col("text"), col("start"))


def _slice_segments(rows: DataFrame, source: Column, offset: Column) -> DataFrame:
    segment = source.substr(
        (offset + 1).cast("int"), (col("stop") - col("start")).cast("int")
    )
    segments = rows.select(*_SPAN_COLUMNS, "bucket", "anchor", segment.alias("piece"))
    return segments.withColumn("digest", unhex(sha2("piece", 256)))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    return (
        segments.groupBy("bucket", "anchor", "digest", "piece")
        .agg(count("*").alias("n_copies"), F.min(struct(*_SPAN_COLUMNS)).alias("first"))
        .select("first.*", "bucket", "anchor", "digest", "piece", "n_copies")
    )


def _find_duplicate_segments(segments: DataFrame, distinct: DataFrame) -> DataFrame:
    """Return the spans of exact duplicate segments, which are matched without a suffix sort."""
    return segments.join(
        distinct.filter(col("n_copies") > 1), "digest", "left_semi"
    ).select(*_SPAN_COLUMNS)


def _rebucket_segments(segments: DataFrame, min_length: int, width: int) -> DataFrame:
    """Split segments wherever the anchor's offset within the window crosses a multiple of ``width``.

    The new bucket key is derived from the bytes common to all windows in that band of offsets.
    """
    anchor = col("anchor")
    band_start = col("band") * width
    last_window = length("piece") - min_length
    bands = sequence(floor((anchor - last_window) / width), floor(anchor / width))
    first = greatest(anchor - band_start - (width - 1), lit(0))
    last = least(anchor - band_start, last_window)
    common_bytes = col("piece").substr(
        (anchor - band_start + 1).cast("int"), lit(min_length - width + 1)
    )
    banded = segments.withColumn("band", explode(bands)).withColumns(
        {
            "offset": first,
            "start": col("start") + first,
            "stop": col("start") + last + min_length,
            "bucket": xxhash64(common_bytes, band_start),
            "anchor": anchor - first,
        }
    )
    return _slice_segments(banded, col("piece"), col("offset"))


def _find_suffix_matches(segments: DataFrame, min_length: int) -> DataFrame:
    """Find duplicate spans by sorting the suffixes within each bucket."""

    def find_partition_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "bucket", _SEGMENTS_PER_SORT):
            anchors, starts, buckets = (
                batch[name].to_numpy() for name in ("anchor", "start", "bucket")
            )
            bounds = np.append(
                0, np.cumsum(pc.binary_length(batch["piece"]).to_numpy())
            )
            data = b"".join(batch["piece"].to_pylist())
            before, after = find_repeats_around_anchors(
                data, bounds, bounds[:-1] + anchors, buckets, min_length
            )
            spans = [
                *batch.select(_DOCUMENT_KEYS).columns,
                starts + anchors - before,
                starts + anchors + after,
            ]
            yield pa.record_batch(spans, _SPAN_COLUMNS).filter(before + after > 0)

    partitioned = segments.select(
        *_DOCUMENT_KEYS, "start", "bucket", "anchor", "piece"
    ).repartition("bucket")
    return partitioned.sortWithinPartitions("bucket").mapInArrow(
        find_partition_matches, f"{_DOCUMENT_DDL}, start bigint, stop bigint"
    )


def _remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping spans and remove them from its text."""
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))

    def remove_partition_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            merged = [
                _merge_spans(doc_spans or [])
                for doc_spans in chunk["items"].to_pylist()
            ]
            retained_text = pa.array(
                map(_text_outside_spans, chunk["text"].to_pylist(), merged), pa.binary()
            )
            columns = [
                chunk["doc_id"],
                chunk["n_bytes"],
                pa.array(merged, spans_type),
                retained_text,
            ]
            yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])

    with_spans = _with_collected_items(texts, spans, array("start", "stop"), "left")
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary"
    n_bytes = length("text").cast("bigint").alias("n_bytes")
    return with_spans.select("doc_id", n_bytes, "text", "items").mapInArrow(
        remove_partition_spans, schema
    )


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    return merged


def _text_outside_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))
