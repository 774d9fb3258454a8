"""Weighted mixing of corpus sources into shards of fixed-length word blocks.

Each source's documents are concatenated in pseudorandom order and split into blocks. A multinomial draw sets how
many slots of each shard a source fills. A source's n-th slot is mapped to a block by a keyed permutation of the
block numbers, so every block is used once before any is repeated. Blocks are then joined to slots by block
number. No step sorts or collects an entire source, and the output is deterministic.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    broadcast,
    call_function,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from forecourt.llm.batches import expand_ranges
from forecourt.llm.hashing import mix
from forecourt.workspace import store

_N_BUCKETS = 4096
_FEISTEL_STEPS = 6
_SLOTS_PER_TASK = 1_000_000


class Mixture(NamedTuple):
    """The ``documents`` with their per-source word offsets, and the document spans (``pieces``) assigned to slots."""

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, words ``taken``, and its source's size and ``target``."""
        join_keys = ["source_no", "offset", "size"]
        words_used = self.pieces.groupBy(*join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        doc_usage = self.documents.join(words_used, join_keys, "left").fillna(
            0, "taken"
        )
        return doc_usage.select(
            "document.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Build the mixed blocks from the same ``docs`` that were passed to ``mix_sources``.

        Returns ``shard``, ``slot``, ``source``, ``doc_ids``, ``n_words`` and ``text``. Within a block,
        documents keep their whitespace and are separated by line feeds.
        """
        pieces_by_doc = self.pieces.groupBy("document").agg(
            collect_list(
                struct("shard", "slot", "source", "offset", "first_word", "n_words")
            ).alias("pieces")
        )
        excerpt = array_join(
            F.slice("words", col("first_word") + 1, col("n_words")), ""
        ).alias("text")
        parts = sort_array(collect_set(struct("offset", "doc_id", "n_words", "text")))
        n_words = aggregate("parts.n_words", lit(0), lambda total, n: total + n).alias(
            "n_words"
        )
        text = array_join("parts.text", "\n").alias("text")
        return (
            docs.select(_document_key(), "text")
            .join(pieces_by_doc, "document")
            .select(
                "document.doc_id",
                "pieces",
                regexp_extract_all("text", lit(r"\S+\s*"), 0).alias("words"),
            )
            .select("doc_id", "words", inline("pieces"))
            .select("shard", "slot", "source", "offset", "doc_id", "n_words", excerpt)
            .repartition("shard", "slot")
            .groupBy("shard", "slot", "source")
            .agg(parts.alias("parts"))
            .select(
                "shard",
                "slot",
                "source",
                col("parts.doc_id").alias("doc_ids"),
                n_words,
                text,
            )
        )


def mix_sources(
    docs: DataFrame,
    weight_fn: Callable[[list[str | None]], Sequence[float]],
    total_ratio: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 512,
    shard_blocks: int = 1_024,
    seed: int = 0,
    max_sources: int = 100_000,
) -> Mixture:
    """Mix ``docs`` by ``source`` to ``total_ratio`` times their word count, for at most ``max_epochs`` epochs.

    ``weight_fn`` receives the source names in code point order, nulls last, and returns their weights. Each
    source contributes its target, rounded to a whole word. Blocks are full, except for a source's last block
    and the block that reaches its target.

    Words are split on ASCII whitespace; null and empty texts have no words and are never sampled. A null source
    is treated as its own source. Rows with null or duplicate ids, and duplicate rows, count as separate documents.
    Other columns are ignored. Per-source metadata is sent to every task, so more than ``max_sources`` sources
    raise a ``ValueError``.
    """
    spark = docs.sparkSession
    size = zeroifnull(regexp_count("text", lit(r"\S+"))).cast("bigint").alias("size")
    doc_sizes = store(docs.select(_document_key(), "source", size), "sizes")
    totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(asc_nulls_last("source"))
        .take(max_sources + 1)
    )
    if len(totals) > max_sources:
        raise ValueError(
            f"There are more than {max_sources} sources; group them, or raise max_sources"
        )
    names = [row[0] for row in totals]
    sizes = np.array([row[1] for row in totals], np.int64)
    targets = allocate_quotas(
        total_ratio * sizes.sum(), np.array(weight_fn(names), float), max_epochs * sizes
    )
    columns = [pa.array(names, pa.string()), np.arange(len(names)), sizes, targets]
    sources = spark.createDataFrame(
        pa.table(columns, ["name", "source_no", "source_size", "target"])
    )
    enriched = doc_sizes.join(
        broadcast(sources), col("source").eqNullSafe(col("name"))
    ).drop("name")
    documents = store(_with_word_offsets(enriched, seed), "packed")
    slots = _build_slots(
        spark, sizes, np.rint(targets).astype(np.int64), block_words, shard_blocks, seed
    )
    return Mixture(documents, _map_slots_to_documents(documents, slots, block_words))


def allocate_quotas(
    total: float, weights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, capping each quota at its limit and redistributing the excess to the rest."""
    quotas = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        quotas[is_active] = (
            (total - quotas[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        over_limit = quotas > limits
        if not over_limit.any():
            break
        quotas[over_limit], is_active = limits[over_limit], is_active & ~over_limit
    return quotas


def sample_shard_ranges(
    n_slots: np.ndarray, shard: int, shard_blocks: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the half-open range of each source's ``n_slots`` slots that is assigned to ``shard``.

    The shard range is bisected repeatedly, with a seeded multinomial draw allocating slots to the first half.
    Any task can therefore compute any shard independently, and each slot is used exactly once across shards.
    """
    low = 0
    high = -(-int(n_slots.sum()) // shard_blocks)
    starts = np.zeros_like(n_slots)
    while high - low > 1:
        middle = (low + high) // 2
        n_sampled = np.zeros_like(n_slots)
        rng = np.random.default_rng((seed, low, high))
        while n_missing := (middle - low) * shard_blocks - n_sampled.sum():
            remaining = n_slots - n_sampled
            n_sampled += np.minimum(
                rng.multinomial(n_missing, remaining / remaining.sum()), remaining
            )
        if shard < middle:
            high, n_slots = middle, n_sampled
        else:
            low = middle
            starts = starts + n_sampled
            n_slots = n_slots - n_sampled
    return starts, starts + n_slots


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)``. Out-of-range indexes are unchanged.

    Uses cycle walking: a Feistel network over the next power of four is reapplied until the result is in range.
    """
    values = indexes.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.flatnonzero(values < sizes)
    while pending.size:
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(_FEISTEL_STEPS):
            key = mix(key + np.uint64(1))
            left, right = right, left ^ mix(right ^ key) & mask
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.view(np.int64)


def _document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("document")


def _with_word_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Add ``offset``, the number of words that precede each document in its source.

    Documents are bucketed by hash. Running sums are computed within each bucket and over a source's bucket totals.
    """
    ranked = documents.withColumn("rank", xxhash64("document", lit(seed)))
    bucketed = ranked.withColumn("lane", pmod("rank", lit(_N_BUCKETS)))

    def count_preceding_words(partition_by: list[str], order_by: list[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("size").over(window) - col("size")

    bucket_keys = ["source_no", "lane"]
    totals = bucketed.groupBy(*bucket_keys).agg(F.sum("size").alias("size"))
    bucket_offsets = totals.select(
        *bucket_keys,
        count_preceding_words(["source_no"], ["lane"]).alias("lane_offset"),
    )
    offset = col("lane_offset") + count_preceding_words(
        bucket_keys, ["rank", "document"]
    )
    return bucketed.join(bucket_offsets, bucket_keys).select(
        *documents.columns, offset.alias("offset")
    )


def _build_slots(
    spark: SparkSession,
    sizes: np.ndarray,
    quotas: np.ndarray,
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Return one row per ``shard`` and ``slot``, with its source, ``block`` and ``length`` in words."""
    n_full_blocks = sizes // block_words
    blocks_per_epoch = np.maximum(-(-sizes // block_words), 1)
    n_epochs, remainder = np.divmod(quotas, np.maximum(sizes, 1))
    n_slots = n_epochs * blocks_per_epoch + -(-remainder // block_words)

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            source, source_slot = expand_ranges(
                *sample_shard_ranges(n_slots, shard, shard_blocks, seed)
            )
            epoch, epoch_slot = np.divmod(source_slot, blocks_per_epoch[source])
            keys = mix(
                mix(source.astype(np.uint64) << 32 | epoch.astype(np.uint64))
                + np.uint64(seed)
            )
            words_left = (
                np.minimum(quotas[source] - epoch * sizes[source], sizes[source])
                - epoch_slot * block_words
            )
            yield pa.record_batch(
                {
                    "shard": np.full(len(source), shard),
                    "slot": np.random.default_rng((seed, shard)).permutation(
                        len(source)
                    ),
                    "source_no": source,
                    "block": permute(epoch_slot, n_full_blocks[source], keys),
                    "length": np.minimum(words_left, block_words),
                }
            )

    total_slots = int(n_slots.sum())
    shards = spark.range(
        -(-total_slots // shard_blocks),
        numPartitions=1 + total_slots // _SLOTS_PER_TASK,
    )
    return shards.mapInArrow(
        generate_slots,
        "shard bigint, slot bigint, source_no bigint, block bigint, length bigint",
    )


def _map_slots_to_documents(
    documents: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    """Return one row per slot and overlapping document, with the overlap's ``first_word`` and ``n_words``."""
    offset = col("offset")
    size = col("size")
    block_start = col("block") * block_words
    block_ids = sequence(
        *(
            call_function("div", pos, lit(block_words))
            for pos in (offset, offset + size - 1)
        )
    )
    start = greatest(offset, block_start)
    stop = least(offset + size, block_start + col("length"))
    return (
        documents.filter(size > 0)
        .withColumn("block", explode(block_ids))
        # Spark estimates the slot count from the much smaller shard count, and would otherwise broadcast the slots.
        .join(slots.hint("merge"), ["source_no", "block"])
        .withColumns(
            {
                "first_word": (start - offset).cast("int"),
                "n_words": (stop - start).cast("int"),
            }
        )
        .filter(col("n_words") > 0)
    )
