"""Detect duplicate and near-duplicate uploads, which are double-counted in the averages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    replace,
    rtrim,
    sequence,
    sha2,
    struct,
    xxhash64,
    zeroifnull,
)

from forecourt.functions.csv_text import strip_byte_order_mark
from forecourt.functions.object_keys import is_csv_key
from forecourt.operators.joins import PAIRS_PER_TASK, lookup_join, sort_merge_join
from forecourt.session import task_count
from forecourt.workspace import materialize, materialize_with_metrics

_TIERS_PER_FREQUENCY = 256
_ROWS_PER_BLOCK = 1000
_ADVERTS_PER_PACK = 10_000


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return the CSV files that duplicate an earlier upload, each with the ID of the original upload.

    Byte-order marks, line ending style and trailing newlines are ignored. Contents are read once and
    compared by SHA-256 digest, so only digests are shuffled.
    """
    content = replace(strip_byte_order_mark(col("body")), lit("\r\n"), lit("\n"))
    digests = materialize(
        files.filter(is_csv_key(col("object_key"))).select(
            "upload_id",
            "object_key",
            "uploaded_at",
            sha2(rtrim(content, lit("\n")), 256).alias("digest"),
        )
    )
    duplicate_digests = (
        digests.filter(col("digest") != sha2(lit(""), 256))
        .groupBy("digest")
        .agg(
            F.min(struct("uploaded_at", "upload_id"))["upload_id"].alias(
                "original_upload_id"
            ),
            count("*").alias("n_files"),
        )
        .filter(col("n_files") > 1)
    )
    return (
        lookup_join(digests, duplicate_digests, ["digest"])
        .filter(col("upload_id") != col("original_upload_id"))
        .select("upload_id", "object_key", "original_upload_id", "n_files")
    )


def find_similar_uploads(
    listings: DataFrame, min_similarity: float = 0.8, min_listings: int = 5
) -> DataFrame:
    """Return all upload pairs whose listing sets have a Jaccard similarity of at least ``min_similarity``.

    Identical sets are deduplicated before the search and identified by the ``stock`` column. Prefix
    filtering compares two sets only if they share one of their rarest listings. Similar sets always do,
    so there are no false negatives (Bayardo et al., "Scaling Up All Pairs Similarity Search", WWW 2007),
    and a listing that appears in every set generates no candidate pairs.
    """
    upload_listings = materialize(
        listings.select("upload_id", "listing_id").dropna().distinct()
    )
    uploads = materialize(_group_identical_sets(upload_listings, min_listings))
    distinct_sets = uploads.filter(col("upload_id") == col("stock"))
    shared = materialize(_shared_listings(upload_listings, distinct_sets))

    similar_pairs = _verify_candidate_pairs(
        _candidate_pairs(shared, min_similarity), shared, min_similarity
    )
    identical_pairs = (
        distinct_sets.filter(col("n_copies") > 1)
        .select("stock", "stock", "size", lit(1.0))
        .toDF(*similar_pairs.columns)
    )
    return _expand_to_upload_pairs(similar_pairs.unionByName(identical_pairs), uploads)


def _group_identical_sets(upload_listings: DataFrame, min_listings: int) -> DataFrame:
    """Assign each upload a set ID (``stock``): the lowest upload ID with the same size and 128-bit fingerprint."""
    hash_cols = ("hash_a", "hash_b")
    hashes = (
        bit_xor(xxhash64(lit(name), "listing_id")).alias(name) for name in hash_cols
    )
    uploads = (
        upload_listings.groupBy("upload_id")
        .agg(count("*").alias("size"), *hashes)
        .filter(col("size") >= min_listings)
    )
    distinct_sets = uploads.groupBy("size", *hash_cols).agg(
        F.min("upload_id").alias("stock"), count("*").alias("n_copies")
    )
    return lookup_join(uploads, distinct_sets, ["size", *hash_cols]).select(
        "upload_id", "stock", "size", "n_copies"
    )


def _shared_listings(upload_listings: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Return each set's listings that also occur in another set; ``frequency`` counts the sets containing each."""
    set_listings = lookup_join(
        upload_listings,
        distinct_sets.select("upload_id", "stock", "size"),
        ["upload_id"],
    ).drop("upload_id")
    frequencies = (
        set_listings.groupBy("listing_id")
        .agg(count("*").alias("frequency"))
        .filter(col("frequency") > 1)
    )
    return lookup_join(
        set_listings, frequencies, ["listing_id"], skewed_like=upload_listings
    )


def _prefix_filter(shared: DataFrame, min_similarity: float) -> DataFrame:
    """Return each set's prefix: the listings that could be its first match with a similar set.

    Under any global ordering, at least ``min_similarity`` of a set must remain at the first common
    listing. Ordering by frequency tier needs only per-tier counts and avoids sorting each set.
    ``n_left`` is the number of the set's listings in the same or a later tier.
    """
    base_tier = floor(log2("frequency") * 2) * _TIERS_PER_FREQUENCY
    tiered = shared.withColumn(
        "tier", base_tier + pmod(xxhash64("listing_id"), lit(_TIERS_PER_FREQUENCY))
    )
    prefix_tiers = (
        tiered.groupBy("stock", "size", "tier")
        .count()
        .withColumn(
            "n_left",
            F.sum("count").over(Window.partitionBy("stock").orderBy(desc("tier"))),
        )
        .filter(col("n_left") / col("size") >= min_similarity)
    )
    return tiered.join(
        prefix_tiers.select("stock", "tier", "n_left"), ["stock", "tier"]
    )


def _candidate_pairs(shared: DataFrame, min_similarity: float) -> DataFrame:
    """Return the set pairs that share a prefix listing and whose Jaccard upper bound reaches ``min_similarity``."""
    prefixes = _prefix_filter(shared, min_similarity)
    replicated = prefixes.withColumn(
        "block", explode(sequence(lit(0), _n_blocks("frequency") - 1))
    )
    salted = prefixes.withColumn(
        "block", pmod(xxhash64("stock"), _n_blocks("frequency"))
    )
    left, right = (
        side.select(
            "listing_id",
            "block",
            *(col(name).alias(name + suffix) for name in ("stock", "size", "n_left")),
        )
        for side, suffix in ((replicated, "_a"), (salted, "_b"))
    )
    return (
        left.join(right, ["listing_id", "block"])
        .filter(
            (col("stock_a") < col("stock_b"))
            & (_jaccard(least("n_left_a", "n_left_b")) >= min_similarity)
        )
        .select("stock_a", "stock_b", "size_a", "size_b")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, shared: DataFrame, min_similarity: float
) -> DataFrame:
    """Count each pair's common listings by array intersection and keep the pairs that reach ``min_similarity``.

    To avoid holding a whole set in one row, both sets are hashed into as many buckets (``pack``) as the larger one
    needs. Each set is bucketed for its own size up to that of its largest possible match, usually the same bucket count.
    """

    def get_bucket_bits(size: Column) -> Column:
        return greatest(ceil(log2(size / _ADVERTS_PER_PACK)), lit(0))

    size = col("size")
    n_buckets = F.pow(lit(2), "bits").cast("long")
    buckets = (
        shared.withColumn(
            "bits",
            explode(
                sequence(
                    get_bucket_bits(size), get_bucket_bits(size / min_similarity + 1)
                )
            ),
        )
        .groupBy("stock", "bits", pmod(xxhash64("listing_id"), n_buckets))
        .agg(collect_list("listing_id"))
    )
    pairs = candidates.withColumn("bits", get_bucket_bits(greatest("size_a", "size_b")))
    pairs = pairs.withColumn("pack", explode(sequence(lit(0), n_buckets - 1)))
    for side in "ab":
        join_keys = [f"stock_{side}", "bits", "pack"]
        pairs = sort_merge_join(
            pairs, buckets.toDF(*join_keys, f"adverts_{side}"), join_keys
        )
    return (
        pairs.groupBy(*candidates.columns)
        .agg(F.sum(F.size(array_intersect("adverts_a", "adverts_b"))).alias("n_shared"))
        .select(
            "stock_a",
            "stock_b",
            "n_shared",
            _jaccard(col("n_shared")).alias("similarity"),
        )
        .filter(col("similarity") >= min_similarity)
    )


def _expand_to_upload_pairs(set_pairs: DataFrame, uploads: DataFrame) -> DataFrame:
    """Expand set pairs into upload pairs, repartitioning by block pair before exploding."""
    block = pmod(xxhash64("upload_id"), _n_blocks("n_copies"))
    blocks = uploads.groupBy("stock", block).agg(collect_list("upload_id"))
    left, right = (
        blocks.toDF(f"stock_{side}", f"block_{side}", f"ids_{side}") for side in "ab"
    )
    n_pairs = zeroifnull(F.sum(F.size("ids_a") * F.size("ids_b")))
    block_pairs, metrics = materialize_with_metrics(
        set_pairs.join(left, "stock_a").join(right, "stock_b"), n_pairs=n_pairs
    )
    n_tasks = task_count(uploads.sparkSession, metrics["n_pairs"], PAIRS_PER_TASK)
    return (
        block_pairs.repartition(n_tasks, "stock_a", "block_a", "stock_b", "block_b")
        .withColumn("id_a", explode("ids_a"))
        .withColumn("id_b", explode("ids_b"))
        .filter((col("stock_a") != col("stock_b")) | (col("id_a") < col("id_b")))
        .withColumns(
            {"upload_a": least("id_a", "id_b"), "upload_b": greatest("id_a", "id_b")}
        )
        .select("upload_a", "upload_b", "n_shared", "similarity")
    )


def _n_blocks(n_rows: str) -> Column:
    """Return the number of blocks to split a key's rows into, so that a large self-join is spread across tasks."""
    return ceil(col(n_rows) / _ROWS_PER_BLOCK)


def _jaccard(n_shared: Column) -> Column:
    return n_shared / (col("size_a") + col("size_b") - n_shared)
