"""Near-duplicate line removal using an exact set-similarity join in pure Spark SQL.

The join is PPJoin (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008).
Each line's tokens are sorted in a global order, rarest first. Two similar lines must share a token early
in that order, so only those prefixes are joined. Length and positional filters, a parity bitmap
(Sandes et al., 2020) and extended prefixes for long lines (Wang et al., SIGMOD 2012) prune the candidate
pairs without false negatives. The remaining candidates are verified against the actual words.

Duplicate clusters are pruned before the join. Identical lines are collapsed to their first occurrence, and
near duplicates are compared with their cluster's most frequent lines (leaders), which resolves nearly all of them.
"""

from fractions import Fraction
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    array_union,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    replace,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from forecourt.functions.evaluation import pushdown_barrier
from forecourt.session import session_settings
from forecourt.workspace import store

_PLACE = ["doc_id", "line_no"]
_PAIR = [*_PLACE, "earlier_doc_id", "earlier_line_no"]
_SUMMARY = [*_PLACE, "size", "bitmap", "half_bitmap"]

_BITS = [*(1 << bit for bit in range(63)), -1 << 63]
_TOKEN_BITS = 24
_LOW_HALF = (1 << 32) - 1
_SIEVE_CELLS = 1 << 14
_WIDE_BITMAP_FROM = 64
_TOKENS_PER_EXTRA_MATCH = 100
_LINES_PER_LEADER = 16
_LEADERS_PER_TOKEN = 6
_HASH_MAP_BITS_SETTING = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"
_TRUNCATING_CASTS = {"spark.sql.ansi.enabled": "false"}
_SETTINGS = {
    # Spark renders and retains a string for every plan it runs, and renders it again after each stage.
    "spark.sql.maxPlanStringLength": "30000",
    # Word lookups run inside a lambda. A subquery is safe there as long as it is uncorrelated.
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions": "true",
    # The stored columns are mostly hashes, for which Parquet would build a dictionary and then discard it.
    "parquet.enable.dictionary": "false",
    # Lines partitioned by doc_id can be joined on (doc_id, line_no) without another shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


class _Line(NamedTuple):
    """Summary columns for the line on one side of a join."""

    doc_id: Column
    line_no: Column
    size: Column
    bitmap: Column
    half_bitmap: Column

    def follows(self, other: "_Line") -> Column:
        return (self.doc_id > other.doc_id) | (
            (self.doc_id == other.doc_id) & (self.line_no > other.line_no)
        )


def deduplicate_lines(
    docs: DataFrame, threshold: float = 0.8, rarity_bits: int = 18, passes: int = 2
) -> DataFrame:
    """Remove lines from ``text`` whose word set has Jaccard similarity >= ``threshold`` with an earlier line.

    Lines are split on line feeds and ordered by ``doc_id``, then line number. Words are split on ASCII
    whitespace and compared exactly. An earlier line counts as a match even if it is itself removed.

    Every row is returned, with ``n_lines`` and ``n_removed_lines`` added or replaced and all other columns
    unchanged. Blank lines are always kept, and a null text stays null with zero lines. A row with a null id
    cannot be ordered, so it passes through unchanged and matches nothing. Rows that share an id are treated
    as one document, so a line number kept in one of them is kept in all.

    ``rarity_bits`` and ``passes`` do not affect the result. Word frequencies are counted in ``2 ** rarity_bits``
    hash buckets, which are sent to every task. The join runs over ``passes`` slices of the vocabulary,
    which reduces its peak disk usage proportionally.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10_000)
    with session_settings(docs.sparkSession, _SETTINGS):
        kept = _find_unmatched_lines(
            docs.select("doc_id", "text").dropna(), ratio, rarity_bits, passes
        )
        return _rebuild_texts(docs, kept)


def _find_unmatched_lines(
    texts: DataFrame, ratio: Fraction, rarity_bits: int, passes: int
) -> DataFrame:
    """Return the non-blank lines that match no earlier line."""
    hashed = _hash_lines(texts).persist(StorageLevel.DISK_ONLY)
    try:
        lines = store(
            _distinct_lines(
                hashed, _build_frequency_table(hashed, rarity_bits), rarity_bits, ratio
            ),
            "lines",
        )
    finally:
        hashed.unpersist(blocking=True)
    lines = _flag_matched_lines(
        lines, _verify_candidate_pairs(_find_leader_pairs(lines, ratio), texts, ratio)
    )
    pairs_by_pass = [
        store(_find_shared_prefix_tokens(lines, ratio, n, passes), "line-pairs")
        for n in range(passes)
    ]
    candidates = (
        reduce(lambda a, b: a.union(b), pairs_by_pass)
        .groupBy(*_PAIR, "n_needed")
        .agg(F.sum("n_shared").alias("n_shared"))
        .filter(col("n_shared") >= col("n_needed"))
        .select(*_PAIR)
    )
    unresolved = lines.filter(~col("settled")).repartition("doc_id")
    matched = _verify_candidate_pairs(candidates, texts, ratio).repartition("doc_id")
    return unresolved.join(matched.hint("merge"), [*_PLACE, "digest"], "left_anti")


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return non-blank lines with a 32-bit hash per distinct word. Words are deduplicated on the full 64 bits."""
    lines = texts.select(
        "doc_id",
        posexplode(split(_normalize_whitespace("text"), "\n")).alias("line_no", "line"),
    )
    # Spark skips codegen for a lambda and its inputs, so the empty word is dropped after hashing.
    hashes = array_remove(
        transform(split("line", " "), lambda word: xxhash64(word)), xxhash64(lit(""))
    )
    with session_settings(texts.sparkSession, _TRUNCATING_CASTS):
        return lines.filter(_has_words(col("line"))).select(
            *_PLACE,
            xxhash64("line").alias("digest"),
            array_distinct(hashes).cast("array<int>").alias("hashes"),
        )


def _has_words(line: Column) -> Column:
    """Check whether a line is non-blank. The first-byte comparison usually short-circuits, avoiding decoding."""
    return (line >= "!") | line.rlike(r"\S")


def _normalize_whitespace(text_col: str) -> Column:
    """Replace whitespace other than line feeds with spaces. A single-character split is twice as fast as a regex."""
    whitespace, original = "\t\v\f\r", col(text_col)
    replaced = reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")), whitespace, original
    )
    return when(reduce(or_, map(original.contains, whitespace)), replaced).otherwise(
        original
    )


def _split_words(line_col: str) -> Column:
    return array_remove(split(line_col, " "), "")


def _hash_bucket(word_hash: Column, rarity_bits: int) -> Column:
    return word_hash.bitwiseAND((1 << rarity_bits) - 1)


def _array_literal(numbers: list[int]) -> Column:
    """Build a constant array by parsing one string, because creating a literal per element is slow."""
    return split(lit(",".join(map(str, numbers))), ",").cast("array<bigint>")


def _build_lookup_table(
    entries: DataFrame, table_size: int, dtype: type[np.integer] = np.int64
) -> Column:
    """Build an array of ``table_size`` 64-bit values, viewed as ``dtype``, from non-zero (index, value) ``entries``.

    The array is sent to tasks as a scalar subquery result. A literal would be embedded in every plan that uses
    it, and Spark would render megabytes of text whenever it names, compares or reports an expression.
    """
    indexes, values = (column.to_numpy() for column in entries.toArrow().columns)
    table = np.zeros(table_size, np.int64)
    table[indexes] = values
    return entries.sparkSession.createDataFrame(
        pa.table({"table": [table.view(dtype)]})
    ).scalar()


def _build_join_prefilter(keys: DataFrame) -> Column:
    """Build a fixed-size Bloom filter that prunes rows before a join with ``keys``. It has no false negatives."""
    key_hash = F.hash(*keys.columns)
    one = lit(1).cast("bigint")
    index = shiftright(key_hash, 6).bitwiseAND(_SIEVE_CELLS - 1)
    bit = call_function("shiftleft", one, key_hash)
    return (
        _build_lookup_table(keys.groupBy(index).agg(bit_or(bit)), _SIEVE_CELLS)[
            index
        ].bitwiseAND(bit)
        != 0
    )


def _build_frequency_table(hashed: DataFrame, rarity_bits: int) -> Column:
    """Build an array of log-scaled line frequencies, with one signed byte per word hash bucket.

    Bucket collisions overestimate word frequencies, but any fixed token order keeps the join exact.
    Eight buckets are counted per row so that a task's counters fit in the CPU cache.
    """
    bucket_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), col("slot").bitwiseAND(7)
    )
    counts = [shiftright(F.sum(col("own_bit").bitwiseAND(1 << n)), n) for n in range(8)]
    log_counts = [floor(4 * log2(count + 1)) - 128 for count in counts]
    shifted_bytes = [
        shiftleft(log_count.bitwiseAND(255), 8 * n)
        for n, log_count in enumerate(log_counts)
    ]
    packed = (
        hashed.select(explode("hashes").alias("hash"))
        .select(_hash_bucket(col("hash"), rarity_bits).alias("slot"))
        .select(shiftright("slot", 3).alias("octet"), bucket_bit.alias("own_bit"))
        .groupBy("octet")
        .agg(reduce(lambda a, b: a.bitwiseOR(b), shifted_bytes).alias("frequencies"))
    )
    # This aggregates every word in the corpus, and rows that overflow a task's fast hash map need a second lookup.
    with session_settings(
        hashed.sparkSession, {_HASH_MAP_BITS_SETTING: str(max(rarity_bits - 2, 16))}
    ):
        return _build_lookup_table(packed, 1 << max(rarity_bits - 3, 0), np.int8)


def _distinct_lines(
    hashed: DataFrame, frequencies: Column, rarity_bits: int, ratio: Fraction
) -> DataFrame:
    """Return each distinct non-blank line with its first position, occurrence count and filter columns.

    A token packs a word's frequency and part of its hash into 32 bits. Words with the same token are still
    counted separately, so collisions can only add candidates.
    """

    def encode_token(word_hash: Column) -> Column:
        frequency = coalesce(frequencies[_hash_bucket(word_hash, rarity_bits)], lit(0))
        return shiftleft(frequency, _TOKEN_BITS).bitwiseOR(
            shiftrightunsigned(word_hash, 32 - _TOKEN_BITS)
        )

    size = F.size("hashes").cast("bigint")
    prefix_length = size - _ceil_multiply(size, ratio) + _required_matches(size)
    prefix = F.slice(
        sort_array(transform("hashes", encode_token)), 1, prefix_length.cast("int")
    )
    summaries = hashed.select(
        *_PLACE,
        "digest",
        size.alias("size"),
        prefix.alias("prefix"),
        _parity_bitmap(_BITS).alias("bitmap"),
        when(size >= _WIDE_BITMAP_FROM, _parity_bitmap(_BITS + [0] * 64)).alias(
            "half_bitmap"
        ),
    )
    return (
        summaries.groupBy(*summaries.drop(*_PLACE).columns)
        .agg(F.min(struct(*_PLACE)).alias("first"), F.count("*").alias("n_copies"))
        .select("first.*", *summaries.drop(*_PLACE).columns, "n_copies")
    )


def _parity_bitmap(masks: list[int]) -> Column:
    """XOR each word's mask into a bitmap. Hamming distance is a lower bound on the number of differing words."""
    mask_table = _array_literal(masks)
    zero = lit(0).cast("bigint")
    return aggregate(
        "hashes",
        zero,
        lambda acc, h: acc.bitwiseXOR(mask_table[h.bitwiseAND(len(masks) - 1)]),
    )


def _ceil_multiply(count: Column, ratio: Fraction) -> Column:
    return call_function(
        "div", count * ratio.numerator + (ratio.denominator - 1), lit(ratio.denominator)
    )


def _required_matches(overlap: Column) -> Column:
    """Return the number of prefix tokens a pair must share.

    The bitmap filter is ineffective for long lines, so they use longer prefixes and require several matches.
    """
    return call_function("div", overlap, lit(_TOKENS_PER_EXTRA_MATCH)) + 1


def _may_match(a: _Line, b: _Line, ratio: Fraction) -> Column:
    """Apply the bitmap and length filters. The cheapest check runs first and rejects most pairs."""

    def is_within_bound(hamming_distance: Column) -> Column:
        max_fraction = (1 - ratio) / (1 + ratio)
        return (
            hamming_distance * max_fraction.denominator
            <= (a.size + b.size) * max_fraction.numerator
        )

    diff = a.bitmap.bitwiseXOR(b.bitmap)
    half_diff = coalesce(a.half_bitmap.bitwiseXOR(b.half_bitmap), lit(0))
    wide_distance = bit_count(half_diff) + bit_count(diff.bitwiseXOR(half_diff))
    length_filter = (
        least(a.size, b.size) * ratio.denominator
        >= greatest(a.size, b.size) * ratio.numerator
    )
    return (
        is_within_bound(bit_count(diff))
        & is_within_bound(wide_distance)
        & length_filter
    )


def _ordered_pair(a: _Line, b: _Line) -> list[Column]:
    key_cols = [a.doc_id, a.line_no, b.doc_id, b.line_no]
    return [
        when(a.follows(b), key_cols[n]).otherwise(key_cols[n - 2]).alias(name)
        for n, name in enumerate(_PAIR)
    ]


def _find_leader_pairs(lines: DataFrame, ratio: Fraction) -> DataFrame:
    """Pair each line with a few leaders: the most frequent lines whose prefix has one of its last prefix tokens.

    Edits introduce rare words, which sort to the start of a prefix, so a near duplicate shares the end of its
    prefix with its cluster. Leaders are drawn from a sample of lines, large enough that every big cluster has
    several. Matches missed here are found by the full join.
    """
    leader_bucket = pmod("digest", lit(_LEADERS_PER_TOKEN))
    leaders = (
        lines.filter(pmod(F.hash(*_PLACE), lit(_LINES_PER_LEADER)) < col("n_copies"))
        .withColumn("token", explode("prefix"))
        .groupBy("token", leader_bucket)
        .agg(F.min(struct(-col("n_copies"), *_SUMMARY)).alias("leader"))
        .select("token", "leader.*")
    )
    tail_tokens = array(*(try_element_at("prefix", lit(pos)) for pos in (-1, -3)))
    probes = lines.select(*_SUMMARY, explode(tail_tokens).alias("token"))
    a, b = (_Line(*(col(f"{side}.{name}") for name in _SUMMARY)) for side in "ab")
    join_condition = (
        (col("a.token") == col("b.token"))
        & _may_match(a, b, ratio)
        & (a.follows(b) | b.follows(a))
    )
    return (
        probes.alias("a")
        .join(leaders.alias("b"), join_condition)
        .select(_ordered_pair(a, b))
        .distinct()
    )


def _flag_matched_lines(lines: DataFrame, matched: DataFrame) -> DataFrame:
    """Add a ``settled`` flag that is true for lines present in ``matched``."""
    prefilter = _build_join_prefilter(matched.select("digest"))
    flagged = lines.filter(prefilter).join(
        matched.withColumn("settled", lit(True)), [*_PLACE, "digest"], "left"
    )
    unmatched = lines.filter(~prefilter).withColumn("settled", lit(False))
    return unmatched.unionByName(
        store(flagged.fillna(False, "settled"), "marked-lines")
    )


def _find_shared_prefix_tokens(
    lines: DataFrame, ratio: Fraction, part: int, n_parts: int
) -> DataFrame:
    """Return the pairs that pass all filters in one vocabulary slice, with shared and required prefix token counts.

    Between two unmatched lines, the longer one probes for the shorter. The shorter line tolerates fewer
    mismatched tokens, so only about the rarer half of its prefix is indexed. An already matched (``settled``)
    line never probes, but its whole prefix is indexed so that later lines of any length can match it.
    """

    def can_reach_overlap(n_remaining: Column, min_overlap: Column) -> Column:
        return n_remaining + _required_matches(min_overlap) > min_overlap

    postings = lines.select(
        *_SUMMARY, "settled", posexplode("prefix").alias("at", "token")
    )
    postings = postings.filter(pmod("token", lit(n_parts)) == part)
    in_index_prefix = can_reach_overlap(
        col("size") - col("at"), _ceil_multiply(col("size"), 2 * ratio / (1 + ratio))
    )
    probes = postings.filter(~col("settled"))
    index = postings.filter(col("settled") | in_index_prefix)

    (a, token_a, pos_a, _), (b, token_b, pos_b, is_matched_b) = _unpack_posting(
        "a"
    ), _unpack_posting("b")
    min_overlap = _ceil_multiply(a.size + b.size, ratio / (1 + ratio))
    positional_filter = can_reach_overlap(
        least(a.size - pos_a, b.size - pos_b), min_overlap
    )
    is_longer = (a.size > b.size) & (a.follows(b) | b.follows(a))
    should_probe = when(is_matched_b | (a.size == b.size), a.follows(b)).otherwise(
        is_longer
    )
    join_condition = (
        (token_a == token_b)
        & _may_match(a, b, ratio)
        & positional_filter
        & should_probe
    )
    return (
        _pack_postings(probes, "a")
        .join(_pack_postings(index, "b").hint("merge"), join_condition)
        .groupBy(*_ordered_pair(a, b), _required_matches(min_overlap).alias("n_needed"))
        .agg(F.count("*").alias("n_shared"))
    )


def _pack_postings(postings: DataFrame, side: str) -> DataFrame:
    """Bit-pack small fields to reduce shuffle size, since every field of a shuffled row takes eight bytes."""

    def pack(high_col: str, low: Column) -> Column:
        return shiftleft(col(high_col).cast("bigint"), 32).bitwiseOR(low)

    return postings.select(
        pack("token", col("at").cast("bigint") * 2 + col("settled").cast("int")).alias(
            "entry"
        ),
        pack("line_no", col("size")).alias("line"),
        "doc_id",
        "bitmap",
        "half_bitmap",
    ).alias(side)


def _unpack_posting(side: str) -> tuple[_Line, Column, Column, Column]:
    """Unpack a posting into its line summary, token, token position and ``settled`` flag."""
    entry, line, doc_id, *bitmaps = (
        col(f"{side}.{n}") for n in ("entry", "line", "doc_id", "bitmap", "half_bitmap")
    )
    summary = _Line(
        doc_id, shiftright(line, 32).cast("int"), line.bitwiseAND(_LOW_HALF), *bitmaps
    )
    pos = shiftright(entry.bitwiseAND(_LOW_HALF), 1)
    return summary, shiftrightunsigned(entry, 32), pos, entry.bitwiseAND(1) == 1


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return the later line of each pair whose exact Jaccard similarity is at least ``ratio``."""
    # Pairs compress 10x or more in Parquet, so their on-disk size is not a safe basis for a broadcast join.
    pairs = store(pairs, "line-candidates")
    line_keys = pairs.select(*_PAIR[:2]).union(pairs.select(*_PAIR[2:]))
    line_nos_by_doc = line_keys.groupBy("doc_id").agg(
        collect_set("line_no").alias("line_nos")
    )
    candidate_lines = store(
        texts.filter(_build_join_prefilter(line_keys.select("doc_id")))
        .join(line_nos_by_doc.hint("shuffle_hash"), "doc_id")
        .select(
            "doc_id",
            "line_nos",
            split(_normalize_whitespace("text"), "\n").alias("lines"),
        )
        .select("doc_id", "lines", explode("line_nos").alias("line_no"))
        .select(*_PLACE, get("lines", "line_no").alias("line")),
        "candidate-lines",
    )
    n_shared = F.size(array_intersect("words", "earlier_words")).cast("bigint")
    n_union = F.size(array_union("words", "earlier_words")).cast("bigint")
    matched = (
        pairs.join(candidate_lines.hint("merge"), _PLACE)
        .join(candidate_lines.toDF(*_PAIR[2:], "earlier_line"), _PAIR[2:])
        .withColumns(
            {
                "words": _split_words("line"),
                "earlier_words": _split_words("earlier_line"),
            }
        )
        .groupBy(*_PLACE, xxhash64("line").alias("digest"))
        .agg(
            bool_or(n_shared * ratio.denominator >= n_union * ratio.numerator).alias(
                "matched"
            )
        )
    )
    return store(matched.filter("matched").drop("matched"), "matched-lines")


def _rebuild_texts(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the lines listed in ``kept``."""
    line_nos_by_doc = store(
        kept.groupBy("doc_id").agg(collect_list("line_no").alias("line_nos")),
        "kept-lines",
    )
    lines = col("lines")
    exempt = transform(
        lines, lambda line, n: when(col("row.doc_id").isNull() | ~_has_words(line), n)
    )
    kept_line_nos = F.filter(
        array_union(exempt, coalesce("line_nos", array())), lambda n: n < F.size(lines)
    )
    updated_row = (
        col("row")
        .withField("text", array_join(transform("staying", lambda n: lines[n]), "\n"))
        .withField("n_lines", zeroifnull(array_size(lines)))
        .withField(
            "n_removed_lines", zeroifnull(array_size(lines) - array_size("staying"))
        )
    )
    return (
        docs.select(struct("*").alias("row"))
        .join(line_nos_by_doc, col("row.doc_id") == col("doc_id"), "left")
        .withColumn("lines", pushdown_barrier(split("row.text", "\n")))
        .withColumn("staying", sort_array(kept_line_nos))
        .select(pushdown_barrier(updated_row).alias("row"))
        .select("row.*")
    )
