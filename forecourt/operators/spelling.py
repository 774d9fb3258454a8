"""Fuzzy matching of misspelled makes to their most common spelling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    lower,
    sequence,
    sha2,
    struct,
    substr,
    trim,
    when,
)

from forecourt.operators.components import connected_components
from forecourt.operators.joins import lookup_join
from forecourt.workspace import materialize

_DIGEST_CHARS = 64


def cluster_makes(listings: DataFrame, min_length: int = 5) -> DataFrame:
    """Cluster makes transitively by edit distance, and map each to the most frequent make in its cluster.

    Case and surrounding spaces are ignored. Names of at least ``min_length`` characters are also linked
    by a single insertion, deletion or substitution; shorter names can legitimately differ by one edit.
    """
    makes = materialize(
        listings.filter(col("make").isNotNull())
        .groupBy("make")
        .agg(count("*").alias("n_rows"))
        .withColumn("form", lower(trim("make")))
    )
    normalized_names = (
        makes.select("form").filter(length("form") >= min_length).distinct()
    )
    roots = connected_components(
        _single_edit_edges(normalized_names)
    ).withColumnRenamed("node", "form")
    members = (
        lookup_join(makes, roots, ["form"], "left")
        .withColumn("root", coalesce("root", "form"))
        .drop("form")
    )
    clusters = members.groupBy("root").agg(
        F.min(struct(-col("n_rows"), "make"))["make"].alias("canonical_make"),
        count("*").alias("n_members"),
    )
    return lookup_join(members, clusters, ["root"]).select(
        "make", "n_rows", "canonical_make", "n_members"
    )


def _single_edit_edges(normalized_names: DataFrame) -> DataFrame:
    """Build edges that connect all names within edit distance 1, without pairwise comparisons.

    Blocking keys are generated by deleting zero or one character at each position. Names that share
    the position and the remaining text are all within one edit, so linking each to the block's minimum
    is enough. Block size is bounded by the number of characters that can occur at that position.
    """
    name = col("form")
    position = col("at")
    n_deleted = col("width")
    variant = concat(left(name, position), substr(name, position + n_deleted + 1))
    blocking_key = when(length(name) - n_deleted < _DIGEST_CHARS, variant).otherwise(
        sha2(variant, 256)
    )
    return (
        normalized_names.withColumn("width", explode(lit([0, 1])))
        .withColumn("at", explode(sequence(lit(0), length(name) - n_deleted)))
        .select(
            name,
            F.min(name).over(Window.partitionBy(position, blocking_key)).alias("least"),
        )
    )
