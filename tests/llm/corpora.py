"""Helpers for building small test corpora. All text is synthetic, including the toxic examples."""

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba be bi ko ku la le mi mo na ne pa ri ro sa se ta ti vé zü".split()
INSULTS = ["dunderhead", "nincompoop", "blockhead", "numbskull"]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "row lines line_nos n_lines words items size score label key host verdict payload offset document".split()


def prose(chance: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(chance.choices(SYLLABLES, k=chance.randint(1, 3)))
        for _ in range(n_words)
    )


def apply_random_edits(chance: random.Random, text: str, n_edits: int) -> str:
    """Return the text after ``n_edits`` random word substitutions, insertions or deletions."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = chance.randrange(len(words) + 1)
        n_deleted, n_inserted = chance.choice([(1, 1), (0, 1), (1, 0)])
        words[pos : pos + n_deleted] = prose(chance, n_inserted).split()
    return " ".join(words)


def insulting(chance: random.Random, n_words: int) -> str:
    words = prose(chance, n_words).split() + chance.choices(
        INSULTS, k=3 + n_words // 25
    )
    return " ".join(chance.sample(words, len(words)))


def make_df(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns to expose column name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
