"""Corpus statistics for model training: fixed-size bucket counts and bounded document samples."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from forecourt.llm.batches import chunk_batches


def count_bucket_frequencies(
    docs: DataFrame, bucket_fn: Callable[[pa.Array], np.ndarray], n_buckets: int
) -> np.ndarray:
    """Count how often ``bucket_fn`` returns each bucket across the ``text`` of all ``docs``.

    Counts are pre-aggregated within each partition. The result has ``n_buckets`` entries regardless of corpus size.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for chunk in chunk_batches(batches):
            np.add.at(counts, bucket_fn(chunk["text"]), 1)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"slot": nonempty_buckets, "n": counts[nonempty_buckets]})

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "slot bigint, n bigint"
    )
    bucket_counts = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(n_buckets, np.int64)
    totals[bucket_counts["slot"].to_numpy()] = bucket_counts["n"].to_numpy()
    return totals


def cap_repeats_per_document(
    doc_indices: np.ndarray, buckets: np.ndarray, n_buckets: int, max_repeats: int = 1
) -> np.ndarray:
    """Keep each bucket at most ``max_repeats`` times per document. With a cap of 1, counts are document frequencies."""
    keys = np.concatenate(
        (np.full(max_repeats, -1), np.sort(doc_indices * n_buckets + buckets))
    )
    return keys[max_repeats:][keys[max_repeats:] != keys[:-max_repeats]] % n_buckets


def sample_documents(docs: DataFrame, ids: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``ids`` whose ``doc_id`` is in ``docs``, adding one matching ``text`` to each.

    Sampling uses a hash of ``doc_id``, so it is independent of partitioning. Only the sampled texts are
    shuffled.
    """
    matched_ids = (
        ids.dropna().distinct().join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_ids = matched_ids.orderBy(xxhash64("doc_id"), *ids.columns).limit(max_rows)
    with_text = docs.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id")
    return with_text.groupBy(*ids.columns).agg(F.min("text").alias("text"))
