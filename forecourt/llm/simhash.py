"""Near-duplicate detection using SimHash and a similarity join on the anchor points of a covering code.

The join follows Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce"
(ICDT 2014). Every bit string is within the covering radius of some codeword, its home anchor. Any string
within the distance threshold of it is therefore within radius plus threshold of that anchor. Replicating
each string to all anchors in that range gives every matching pair a common join key, so no pair is missed.

Covering all 64 bits would need a replication factor in the thousands. Instead, the fingerprint is split into
enough parts that a matching pair differs by at most one bit in one of them, and each part is covered by a
Hamming code (radius 1). A distance of 3 needs two parts with 2**26 anchors each and a replication factor of 32.
"""

from itertools import batched, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_and,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    transform,
)

from forecourt.llm.batches import with_text_columns
from forecourt.llm.clusters import find_connected_components
from forecourt.llm.selection import exclude_doc_ids
from forecourt.operators.joins import lookup_join, skew_aware_join
from forecourt.workspace import store

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_size: int = 3) -> int:
    """Compute the SimHash of a UTF-8 text: the bits set in more than half of its shingles' XXH64 hashes.

    The text is split on ASCII whitespace and only A-Z is lowercased. A text with fewer than
    ``shingle_size`` words forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    width = min(shingle_size, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    bit_counts = np.zeros(64, np.int64)
    for hashes in batched(
        map(xxhash.xxh64_digest, shingles, repeat(_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bit_counts += (
            np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(2 * bit_counts > len(words) - width + 1))


def group_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed bigint) and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is identified
    by its minimum document id. Null and empty texts have fingerprint zero and are linked like any other.
    Duplicate rows get the same result. Rows with a null id can still connect other rows; a component with only
    null ids has a null ``component_id``. Other columns are ignored.
    """

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
        return [
            np.array(
                [fingerprint(text, shingle_size) for text in encoded], np.uint64
            ).view(np.int64)
        ]

    hashed = store(
        with_text_columns(
            docs.select("doc_id", "text"), compute_fingerprints, "fingerprint bigint"
        ),
        "prints",
    )
    distinct = store(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct-prints",
    )
    roots = find_connected_components(
        find_near_duplicate_pairs(distinct.select("fingerprint"), max_distance)
    ).toDF("fingerprint", "root")
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    with_roots = store(with_roots, "print-groups")
    components = lookup_join(
        with_roots,
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )
    grouped = lookup_join(
        hashed, components.select("fingerprint", "component_id"), ["fingerprint"]
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep rows whose id is null or a component id from :func:`group_near_duplicates`, preserving all columns."""
    groups = group_near_duplicates(docs, shingle_size, max_distance)
    duplicate_flags = groups.groupBy("doc_id").agg(
        bool_and(col("doc_id") != col("component_id")).alias("follows")
    )
    return exclude_doc_ids(docs, duplicate_flags.filter("follows"))


def find_near_duplicate_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return all pairs of the distinct bigint ``fingerprint`` values within Hamming distance ``max_distance``.

    Each fingerprint is compared with all those replicated to its home anchor, so a pair may appear more than
    once. Skewed anchors are split into blocks that are processed by separate tasks.
    """
    if not 0 <= max_distance <= 17:
        raise ValueError("The distance must be from 0 to 17 bits")
    n_parts = max_distance // 2 + 1
    part_bits = 64 // n_parts
    code_length = (1 << (part_bits + 1).bit_length() - 1) - 1
    words = (
        shiftrightunsigned("fingerprint", part * part_bits) for part in range(n_parts)
    )
    parts = array(*(word.bitwiseAND((1 << code_length) - 1) for word in words))
    exploded = fingerprints.select(
        "fingerprint", posexplode(parts).alias("part", "word")
    )
    exploded = exploded.withColumn("syndrome", _syndrome(col("word"), code_length))
    home_anchor = col("word").bitwiseXOR(_bit_mask(col("syndrome")))
    by_home_anchor = exploded.select(
        "part", home_anchor.alias("anchor"), col("fingerprint").alias("resident")
    )
    anchors = explode(_anchors_within_two(col("word"), col("syndrome"), code_length))
    replicated = exploded.select(
        "part", anchors.alias("anchor"), col("fingerprint").alias("visitor")
    )
    left, right = col("resident"), col("visitor")
    return (
        skew_aware_join(by_home_anchor, replicated, ["anchor", "part"])
        .filter((left < right) & (bit_count(left.bitwiseXOR(right)) <= max_distance))
        .select(left, right)
    )


def _bit_mask(position: Column) -> Column:
    """Return the mask for a 1-based bit position, or zero for position 0."""
    return shiftrightunsigned(
        call_function("shiftleft", lit(1).cast("bigint"), position), 1
    )


def _syndrome(word: Column, code_length: int) -> Column:
    """Return the XOR of the set bit positions: zero for a Hamming codeword, otherwise the bit to flip to get one."""
    weights = [1 << parity_bit for parity_bit in range(code_length.bit_length())]
    masks = (
        sum(1 << bit for bit in range(code_length) if (bit + 1) & weight)
        for weight in weights
    )
    return sum(
        bit_count(word.bitwiseAND(mask)) % 2 * weight
        for mask, weight in zip(masks, weights)
    )


def _anchors_within_two(word: Column, syndrome: Column, code_length: int) -> Column:
    """Return the codewords within Hamming distance 2 of ``word``.

    Flipping two bits gives a codeword if and only if their positions XOR to the syndrome. If ``word`` is
    already a codeword, it is the only result.
    """
    positions = F.filter(
        sequence(lit(0), lit(code_length)),
        lambda i: (i == 0) | (i < i.bitwiseXOR(syndrome)),
    )
    return transform(
        positions,
        lambda i: word.bitwiseXOR(_bit_mask(i)).bitwiseXOR(
            _bit_mask(i.bitwiseXOR(syndrome))
        ),
    )
