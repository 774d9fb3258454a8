"""Detect benchmark items in training documents, including edited or reworded copies.

A seed is an item n-gram whose words are too rare in the corpus to co-occur by chance. Rarity is estimated
from word frequencies rather than the n-gram's own count, so frequently leaked items still have seeds.
Documents are joined to items on seeds, and each candidate passage is verified by Smith-Waterman alignment.

Both inputs can be arbitrarily large. Only two fixed-size structures are sent to every task: the
word frequencies, and a Bloom filter that prunes documents without any seed before the shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_or,
    call_function,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    shiftright,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from forecourt.llm.alignment import GAP, MATCH, Alignment, align
from forecourt.llm.batches import with_text_columns
from forecourt.llm.hashing import mix, hash_to_buckets
from forecourt.llm.selection import exclude_doc_ids
from forecourt.llm.statistics import count_bucket_frequencies
from forecourt.llm.words import tokenize_normalized
from forecourt.workspace import store

_FREQUENCY_BITS = 18
_BLOOM_BLOCKS = 1 << 20
_BLOOM_SHIFTS = (32, 38, 44, 50)
_ALIGNMENT_TYPE = pa.struct(dict.fromkeys(Alignment._fields, pa.int64()))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    seed_words: int = 3,
    seed_bits: float = 28.0,
    min_similarity: float = 0.5,
    sufficient_words: int = 13,
    min_words: int = 6,
) -> DataFrame:
    """Return one row per matching document and item: ``doc_id``, ``item_id``, ``similarity``, ``start``, ``stop``.

    Matching ignores case and punctuation. ``similarity`` is the alignment score divided by the score of a
    verbatim copy, and ``start`` and ``stop`` are word offsets in the document. An item matches if the
    similarity reaches ``min_similarity`` or the score reaches that of ``sufficient_words`` verbatim words,
    provided the score is at least that of ``min_words`` words. An item shorter than ``min_words`` must match
    exactly and in full, and the joint probability of its words must be below ``2 ** -seed_bits``.

    Seeds are the n-grams of ``seed_words`` words with probability below ``2 ** -seed_bits``, and always include
    the rarer half of each item's n-grams. An item shorter than ``seed_words`` is its own seed. A copy that
    preserves no seed is not detected.

    Null and empty texts never match. Duplicate rows count once, null ids are treated like any other id, and
    rows that share an id are reported together under that id. Other columns are ignored.
    """
    items = store(
        _extract_item_seeds(
            items, _word_surprisal(docs), seed_words, seed_bits, min_words
        ),
        "items",
    )
    seeds = items.select(
        "item", size("words").alias("n_words"), explode("seeds").alias("seed")
    ).distinct()
    seed_lengths = _seed_lengths(items, seed_words)
    candidates = store(
        _find_candidate_documents(docs, _build_bloom_filter(seeds), seed_lengths),
        "seeded-documents",
    )
    aligned = _find_best_alignments(
        _extract_candidate_passages(candidates, seeds).join(
            items.select("item", "words"), "item"
        )
    )
    score_in_words = col("score") / MATCH
    lower_bound = least("n_words", lit(min_words))
    threshold = greatest(
        least(col("n_words") * min_similarity, lit(sufficient_words)), lower_bound
    )
    similarity = (score_in_words / col("n_words")).alias("similarity")
    return (
        aligned.where(score_in_words >= threshold)
        .select("doc_id", "item_id", similarity, "start", "stop")
        .distinct()
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose id is reported by :func:`find_contamination`. Rows with a null id are kept."""
    return exclude_doc_ids(docs, find_contamination(docs, items))


def _with_surrogate_key(df: DataFrame, id_column: str, key_column: str) -> DataFrame:
    """Select ``text`` with a non-null surrogate key that distinguishes different texts with the same id."""
    surrogate_key = struct(
        col(id_column).cast("bigint").alias(id_column),
        xxhash64("text").alias("text_hash"),
    )
    return df.select(surrogate_key.alias(key_column), "text")


def _word_surprisal(docs: DataFrame) -> np.ndarray:
    """Return the surprisal (negative log2 of relative corpus frequency) of each word hash bucket."""
    counts = count_bucket_frequencies(
        docs,
        lambda texts: hash_to_buckets(
            tokenize_normalized(texts).hashes(), _FREQUENCY_BITS
        ),
        1 << _FREQUENCY_BITS,
    )
    return np.log2((counts.sum() + 1) / (counts + 1))


def _hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every sliding window of ``n`` consecutive words."""
    ngram_count = max(len(hashes) - n + 1, 0)
    ngram_hashes = np.zeros(ngram_count, np.uint64)
    for offset in range(n):
        ngram_hashes = mix(ngram_hashes + hashes[offset : offset + ngram_count])
    return ngram_hashes.view(np.int64)


def _to_list_array(
    values: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(n_texts + 1)), values
    )


def _extract_item_seeds(
    items: DataFrame, surprisal: np.ndarray, n: int, seed_bits: float, min_words: int
) -> DataFrame:
    def select_seeds(hashes: np.ndarray) -> np.ndarray:
        word_bits = surprisal[hash_to_buckets(hashes, _FREQUENCY_BITS)]
        if not len(hashes) or (len(hashes) < min_words and word_bits.sum() < seed_bits):
            return np.zeros(0, np.int64)
        if len(hashes) < n:
            return _hash_ngrams(hashes, len(hashes))
        ngram_bits = np.convolve(word_bits, np.ones(n), "valid")
        return _hash_ngrams(hashes, n)[
            ngram_bits >= min(seed_bits, np.median(ngram_bits))
        ]

    def extract_words_and_seeds(texts: pa.Array) -> list[pa.Array]:
        words = tokenize_normalized(texts)
        word_lists = _to_list_array(
            words.hashes().view(np.int64), words.owners, len(texts)
        )
        return [
            word_lists,
            pa.array(
                [
                    select_seeds(item.values.to_numpy().view(np.uint64))
                    for item in word_lists
                ],
                word_lists.type,
            ),
        ]

    distinct_items = _with_surrogate_key(items, "item_id", "item").distinct()
    return with_text_columns(
        distinct_items,
        extract_words_and_seeds,
        "words array<bigint>, seeds array<bigint>",
    )


def _seed_lengths(items: DataFrame, n: int) -> list[int]:
    """Return ``n`` and the distinct lengths of shorter items that serve as their own seed."""
    short_lengths = (
        items.where((size("words") < n) & (size("seeds") > 0))
        .select(size("words"))
        .distinct()
    )
    return [n, *(length for (length,) in short_lengths.collect())]


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter: each seed sets a few bits in one block. The seed join drops false positives."""
    seed, one = col("seed"), lit(1).cast("bigint")
    bit = explode(
        array(
            *(
                shiftright(seed, shift).bitwiseAND(63).cast("int")
                for shift in _BLOOM_SHIFTS
            )
        )
    )
    bit_positions = seeds.select(
        seed.bitwiseAND(_BLOOM_BLOCKS - 1).alias("cell"), bit.alias("bit")
    )
    block_masks = (
        bit_positions.groupBy("cell")
        .agg(bit_or(call_function("shiftleft", one, col("bit"))).alias("bits"))
        .toArrow()
    )
    blocks = np.zeros(_BLOOM_BLOCKS, np.int64)
    blocks[block_masks["cell"].to_numpy()] = block_masks["bits"].to_numpy()
    return blocks


def _probe_bloom_filter(
    ngram_hashes: np.ndarray, bloom_filter: np.ndarray
) -> np.ndarray:
    blocks = bloom_filter[ngram_hashes & _BLOOM_BLOCKS - 1]
    hit_indices = np.flatnonzero(blocks)
    for shift in _BLOOM_SHIFTS:
        hit_indices = hit_indices[
            blocks[hit_indices] >> (ngram_hashes[hit_indices] >> shift & 63) & 1 == 1
        ]
    return hit_indices


def _find_candidate_documents(
    docs: DataFrame, bloom_filter: np.ndarray, seed_lengths: list[int]
) -> DataFrame:
    """Return documents with Bloom filter hits, along with the matching n-grams, their positions and all word hashes."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def find_hits(hashes: np.ndarray, text_indices: np.ndarray, n: int) -> np.ndarray:
        ngram_hashes = _hash_ngrams(hashes, n)
        hit_indices = _probe_bloom_filter(ngram_hashes, broadcast_filter.value)
        hit_indices = hit_indices[
            text_indices[hit_indices] == text_indices[hit_indices + n - 1]
        ]
        return np.stack((hit_indices, ngram_hashes[hit_indices]))

    def probe_texts(texts: pa.Array) -> list[pa.Array]:
        words = tokenize_normalized(texts)
        hashes = words.hashes()
        hits = np.hstack([find_hits(hashes, words.owners, n) for n in seed_lengths])
        hit_indices, ngram_hashes = hits[:, np.argsort(hits[0], kind="stable")]
        text_indices = words.owners[hit_indices]
        candidate_mask = np.isin(words.owners, text_indices, kind="table")
        positions = hit_indices - (np.cumsum(words.counts) - words.counts)[text_indices]
        word_lists = _to_list_array(
            hashes.view(np.int64)[candidate_mask],
            words.owners[candidate_mask],
            len(texts),
        )
        return [
            _to_list_array(ngram_hashes, text_indices, len(texts)),
            _to_list_array(positions, text_indices, len(texts)),
            word_lists,
        ]

    added_ddl = "seeds array<bigint>, positions array<bigint>, words array<bigint>"
    return with_text_columns(
        _with_surrogate_key(docs, "doc_id", "document"), probe_texts, added_ddl
    ).where(size("seeds") > 0)


def _extract_candidate_passages(candidates: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return one row per item and ``passage`` around its seed matches, with the passage's ``offset`` in the document.

    No positive-scoring alignment is longer than a tile, so a seed's tile and the two adjacent tiles fully contain it.
    """
    tile_words = col("n_words") * (1 + MATCH // -GAP)
    offset = (
        greatest(floor(col("position") / tile_words) - 1, lit(0)) * tile_words
    ).cast("int")
    return (
        candidates.select(
            "document",
            inline(arrays_zip("seeds", "positions")).alias("seed", "position"),
        )
        .join(seeds, "seed")
        .select("document", "item", "n_words", offset.alias("offset"))
        .distinct()
        .join(candidates.select("document", "words"), "document")
        .withColumn("passage", F.slice("words", col("offset") + 1, 3 * tile_words))
        .drop("words")
    )


def _find_best_alignments(passages: DataFrame) -> DataFrame:
    """Align each item's ``words`` with its passages and keep the best result per document. Ties go to the earliest."""

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences = (
                (word_list.values.to_numpy() for word_list in batch[name])
                for name in ("words", "passage")
            )
            alignments = pa.array(map(align, *sequences), _ALIGNMENT_TYPE)
            yield batch.drop_columns(["words", "passage"]).append_column(
                "found", alignments
            )

    schema = (
        passages.drop("words", "passage")
        .withColumn("found", lit(None).cast(from_arrow_type(_ALIGNMENT_TYPE)))
        .schema
    )
    start, stop = (
        (col("offset") + col("found")[bound]).alias(bound)
        for bound in ("start", "stop")
    )
    return (
        passages.mapInArrow(align_partition, schema)
        .groupBy("document", "item", "n_words")
        .agg(
            F.min(struct(-col("found.score"), stop, start, "found.score")).alias("best")
        )
        .select("document.doc_id", "item.item_id", "n_words", "best.*")
    )
