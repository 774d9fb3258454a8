"""Join strategies for data with skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from forecourt.session import task_count
from forecourt.workspace import materialize_with_metrics

ROWS_PER_TASK = 250_000
PAIRED_ROWS_PER_TASK = 500
PAIRS_PER_TASK = 10_000_000

_SAMPLED_ROWS_PER_TASK = 25
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 4096
_VARIABLE_LENGTH = (StringType, BinaryType, ArrayType, MapType, StructType)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` table with one or a few rows per key.

    The lookup is materialized eagerly to estimate its size. If it fits within
    ``spark.sql.autoBroadcastJoinThreshold``, it is broadcast and ``df`` is not shuffled. Otherwise,
    keys with more than :data:`ROWS_PER_TASK` rows are salted. Detecting them scans the keys of ``df``;
    pass ``skewed_like`` to scan a cheaper DataFrame with the same keys instead.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    lookup, metrics = materialize_with_metrics(
        lookup, n_bytes=F.sum(_row_bytes(lookup))
    )
    if (metrics["n_bytes"] or 0) <= _broadcast_limit(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    if hot_keys := _hot_keys(keys, ROWS_PER_TASK, n_salts=skewed_like or df):
        df, lookup = (_with_salt_counts(side, hot_keys, keys) for side in (df, lookup))
    else:
        return sort_merge_join(df, lookup, keys, how)
    # Salting by input partition ID spreads even identical rows and is stable across task retries.
    salted = df.withColumn("salt", spark_partition_id() % col("n_salts")).drop(
        "n_salts"
    )
    replicated = lookup.withColumn("salt", _explode_salts("n_salts")).drop("n_salts")
    return sort_merge_join(salted, replicated, [*keys, "salt"], how).drop("salt")


def skew_aware_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an ``inner`` or ``full`` join on keys that should be unique but may be heavily duplicated on both sides.

    Duplicate keys produce a Cartesian product. If a key has more than :data:`PAIRED_ROWS_PER_TASK` rows,
    both sides are salted into blocks, and the block pairs are distributed across all tasks.
    """
    keys = list(keys)
    hot_keys = _hot_keys(keys, PAIRED_ROWS_PER_TASK, n_left=left, n_right=right)
    if not hot_keys:
        return left.join(right, keys, how)
    join_keys = [*keys, "left_salt", "right_salt"]
    n_block_pairs = hot_keys.agg(F.sum(col("n_left") * col("n_right"))).first()[0]
    n_tasks = task_count(
        left.sparkSession, n_block_pairs * PAIRED_ROWS_PER_TASK**2, PAIRS_PER_TASK
    )

    def add_salts(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        return (
            _with_salt_counts(df, hot_keys, keys)
            .withColumn(
                f"{this_side}_salt",
                pmod(xxhash64(spark_partition_id(), *df.columns), f"n_{this_side}"),
            )
            .withColumn(f"{other_side}_salt", _explode_salts(f"n_{other_side}"))
            .drop("n_left", "n_right")
            .repartition(n_tasks, *join_keys)
        )

    joined = (
        add_salts(left, "left", "right")
        .join(add_salts(right, "right", "left"), join_keys)
        .drop(*join_keys[-2:])
    )
    if how == "full":
        for side, other in ((left, right), (right, left)):
            unmatched = lookup_join(
                side, other.select(*keys).distinct(), keys, "left_anti"
            )
            joined = joined.unionByName(unmatched, allowMissingColumns=True)
    return joined


def sort_merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join regardless of Spark's size estimates.

    Spark sorts on an eight-byte prefix of the first key and falls back to full row comparison on ties.
    Ties are common with composite keys, so a hash of the keys is prepended. Key types must match on both sides.
    """
    if len(keys) == 1:
        return left.join(right.hint("merge"), list(keys), how)
    left, right = (
        side.withColumn("key_hash", xxhash64(*keys)) for side in (left, right)
    )
    return left.join(right.hint("merge"), ["key_hash", *keys], how).drop("key_hash")


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key is estimated to have more than :data:`PAIRED_ROWS_PER_TASK` rows."""
    return _hot_keys(keys, PAIRED_ROWS_PER_TASK, n_salts=df) is not None


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with regular keys and rows with hot keys (over about :data:`ROWS_PER_TASK` rows).

    All rows for a key end up in the same output. Detecting hot keys requires a scan of the keys of ``df``.
    """
    hot_keys = _hot_keys(keys, ROWS_PER_TASK, n_tasks=df)
    if not hot_keys:
        return df, df.limit(0)
    is_hot = xxhash64(*keys) == col("key_hash")
    return df.join(broadcast(hot_keys), is_hot, "left_anti"), df.join(
        broadcast(hot_keys), is_hot, "left_semi"
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, negate: bool = False, skewed: bool = True
) -> DataFrame:
    """Filter ``df`` with a null-safe semi join on all columns of ``keys_df``, or an anti join if ``negate`` is set.

    Pass ``skewed=False`` to skip the hot key scan when ``df`` has few rows per key.
    """
    join_key = struct(*keys_df.columns).alias("whole_key")
    how = "left_anti" if negate else "left_semi"
    keyed = df.select("*", join_key)
    skewed_like = keyed if skewed else keyed.limit(0)
    return lookup_join(
        keyed, keys_df.select(join_key), ["whole_key"], how, skewed_like
    ).drop("whole_key")


def _row_bytes(df: DataFrame) -> Column:
    """Estimate row size as eight bytes of overhead, eight per column, and the length of variable-length values."""
    variable_columns = (
        field.name
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_LENGTH)
    )
    lengths = (
        zeroifnull(octet_length(col(name).cast("string"))) for name in variable_columns
    )
    return sum(lengths, lit(8 + 8 * len(df.columns)))


def _broadcast_limit(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _hot_keys(
    keys: Sequence[str], rows_per_task: int, **sides: DataFrame
) -> DataFrame | None:
    """Return the hashes of the most frequent keys, with the task count each needs on each of the named ``sides``.

    Return None if every key fits in one task. Counts are estimated from a sample, so a hot key can be
    missed; that affects load balancing but not correctness.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
    hashed = (
        df.select(xxhash64(*keys), lit(name)).toDF("key_hash", "side")
        for name, df in sides.items()
    )

    def estimate_task_count(side: str) -> Column:
        n_tasks = ceil(count_if(col("side") == side) / (fraction * rows_per_task))
        return least(greatest(n_tasks, lit(1)), lit(_MAX_SALTS)).alias(side)

    hot_keys, metrics = materialize_with_metrics(
        reduce(lambda a, b: a.union(b), hashed)
        .sample(fraction, seed=0)
        .groupBy("key_hash")
        .agg(*map(estimate_task_count, sides))
        .filter(sum(map(col, sides)) > len(sides))
        .orderBy(sum(map(col, sides)).desc())
        .limit(_MAX_HOT_KEYS),
        n_keys=count("*"),
    )
    return hot_keys if metrics["n_keys"] else None


def _with_salt_counts(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    joined = df.join(broadcast(hot_keys), xxhash64(*keys) == col("key_hash"), "left")
    return joined.drop("key_hash").fillna(1, subset=hot_keys.drop("key_hash").columns)


def _explode_salts(n_salts: str) -> Column:
    return explode(sequence(lit(0), col(n_salts) - 1))
