"""Test that source mixing meets its quotas, completes each epoch before repeating, and preserves document words."""

import random
from collections import Counter

import numpy as np
import pytest

from forecourt.llm.mixing import (
    sample_shard_ranges,
    mix_sources,
    permute,
    allocate_quotas,
)
from forecourt.llm.recipe import source_weights
from tests.llm.corpora import make_df

SCHEMA = "doc_id bigint, text string, source string"


def test_redistributes_excess_quota_within_limits():
    weights = np.array([3.0, 1, 2, 0])
    limits = np.array([10, 1_000, 50, 5])
    assert allocate_quotas(120, weights, limits).tolist() == [10, 60, 50, 0]
    assert allocate_quotas(5_000, weights, limits).tolist() == [10, 1_000, 50, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000])
def test_each_key_gives_a_permutation(size):
    orders = [
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    ]
    assert sorted(orders[0]) == sorted(orders[1]) == list(range(size))
    assert size < 16 or orders[0] != orders[1]


def test_shards_are_full_and_use_every_slot_once():
    n_slots = np.array([5_000, 0, 2_500, 3])
    starts, stops = np.array(
        [sample_shard_ranges(n_slots, shard, 600, seed=1) for shard in range(13)]
    ).transpose(1, 0, 2)
    assert (
        not starts[0].any()
        and (starts[1:] == stops[:-1]).all()
        and (stops[-1] == n_slots).all()
    )
    counts = stops - starts
    assert counts.sum(axis=1).tolist() == [600] * 12 + [303]
    assert len(set(counts[:-1, 0])) > 1 and abs(counts[:-1, 0] - 400).max() < 70


def test_mixes_sources_with_edge_case_documents(spark, no_broadcast):
    rng = random.Random(13)
    sources = rng.choices(["a", "B", "é", None], [10, 1, 4, 4], k=120)
    sizes = [3_000, *(rng.randint(0, 90) for _ in sources[1:])]
    rows = [
        (n, "\n".join(f"{n}:{pos}" for pos in range(sizes[n])), source)
        for n, source in enumerate(sources)
    ]
    docs = make_df(
        spark,
        [
            *rows,
            rows[1],
            (None, "None:0\tNone:1", "a"),
            (200, None, "void"),
            (201, " ", "a"),
        ],
        SCHEMA,
    )
    settings = {
        "total_ratio": 1.5,
        "max_epochs": 2,
        "block_words": 32,
        "shard_blocks": 50,
    }
    mixture = mix_sources(docs, source_weights, **settings)
    usage = mixture.usage().collect()
    blocks = mixture.blocks(docs).collect()

    source_names = ["B", "a", "void", "é", None]
    totals = np.array(
        [sum(row.size for row in usage if row.source == name) for name in source_names]
    )
    targets = allocate_quotas(
        1.5 * (sum(sizes) + sizes[1] + 2), np.array([3.0, 1, 2, 3, 1]), 2 * totals
    )
    assert len(usage) == 124
    assert {(row.source, row.source_size, row.target) for row in usage} == set(
        zip(source_names, totals, targets)
    )
    assert [
        sum(row.taken for row in usage if row.source == name) for name in source_names
    ] == np.rint(targets).tolist()
    assert all(
        row.target // row.source_size * row.size <= row.taken <= 2 * row.size
        for row in usage
        if row.size
    )

    sampled_word_counts = Counter()
    for row in usage:
        sampled_word_counts[str(row.doc_id)] += row.taken
    assert (
        Counter(
            word.partition(":")[0] for block in blocks for word in block.text.split()
        )
        == sampled_word_counts
    )
    assert all(len(block.text.split()) == block.n_words for block in blocks)
    assert sum(block.n_words != 32 for block in blocks) <= 2 * len(source_names)
    assert sorted(50 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert Counter(
        mix_sources(docs.repartition(5), source_weights, **settings).usage().collect()
    ) == Counter(usage)


def test_handles_empty_input_and_rejects_too_many_sources(spark):
    docs = make_df(spark, [], SCHEMA)
    mixture = mix_sources(docs, source_weights)
    assert mixture.usage().isEmpty() and mixture.blocks(docs).isEmpty()
    with pytest.raises(ValueError, match="sources"):
        mix_sources(
            make_df(spark, [(1, "x", "a"), (2, "y", "b")], SCHEMA),
            source_weights,
            max_sources=1,
        )
