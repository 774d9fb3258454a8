"""Test multi-index cell lookup and near-duplicate linking against brute-force search."""

import math

import numpy as np
import pytest

from forecourt.llm.embedding_dedup import link_near_duplicates
from forecourt.llm.multi_index import MultiIndex
from forecourt.llm.vectors import normalize_rows
from tests.llm.corpora import make_df, find_connected_components

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def test_nearest_cells_are_sorted_by_distance():
    vectors = normalize_rows(np.random.default_rng(1).standard_normal((300, 9)))
    index = MultiIndex.fit(vectors, 6)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    expected = ((vectors[:, None] - centroids) ** 2).sum(axis=2).argsort(axis=1)
    for n_cells in (1, 4, 36):
        assert (index.nearest_cells(vectors, n_cells) == expected[:, :n_cells]).all()


def brute_force_links(vectors, labels):
    unit_vectors = normalize_rows(vectors)
    return (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )


def run_link_near_duplicates(spark, vectors, labels, **options):
    rows = list(zip(range(len(labels)), vectors.tolist(), labels.tolist()))
    return (
        link_near_duplicates(make_df(spark, rows, SCHEMA), **options)
        .toPandas()
        .sort_values("vec_id")
    )


def test_recall_for_pairs_near_threshold(spark):
    rng = np.random.default_rng(2)
    originals = rng.standard_normal((2_000, 64))
    vectors = np.vstack(
        (originals, originals + 0.38 * rng.standard_normal(originals.shape))
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    expected = brute_force_links(vectors, labels).sum(axis=1)
    actual = run_link_near_duplicates(spark, vectors, labels).n_links.to_numpy()
    assert (actual <= expected).all()
    assert actual.sum() >= 0.97 * expected.sum() > 1_000


def test_recall_holds_for_each_embedding_size(spark):
    rng = np.random.default_rng(4)
    originals = rng.standard_normal((600, 64))
    high_dim_vectors = np.vstack(
        (originals, originals + 0.36 * rng.standard_normal(originals.shape))
    )
    groups = [
        rng.standard_normal((2_000, 8)),
        high_dim_vectors,
        rng.standard_normal((25, 2)),
    ]
    rows = [
        (n, vector, 0)
        for n, vector in enumerate(
            vector for group in groups for vector in group.tolist()
        )
    ]
    n_links = (
        link_near_duplicates(make_df(spark, rows, SCHEMA))
        .toPandas()
        .sort_values("vec_id")
        .n_links.to_numpy()
    )
    for vectors, actual in zip(groups, np.split(n_links, [2_000, 3_200])):
        expected = brute_force_links(vectors, np.zeros(len(vectors))).sum(axis=1)
        assert (actual <= expected).all()
        assert actual.sum() >= 0.97 * expected.sum() > 0


def test_links_are_exact_when_large_cluster_is_split_into_blocks(spark, no_broadcast):
    rng = np.random.default_rng(3)
    cluster = rng.standard_normal(16) + 0.02 * rng.standard_normal((150, 16))
    chain = np.pad(
        [[math.cos(step / 3), math.sin(step / 3)] for step in range(9)],
        ((0, 0), (0, 14)),
    )
    vectors = np.vstack((rng.standard_normal((300, 16)), cluster, cluster[:20], chain))
    labels = np.zeros(len(vectors), int)
    adjacency = brute_force_links(vectors, labels)
    actual = run_link_near_duplicates(
        spark, vectors, labels, target_recall=1, block_rows=16
    )
    assert actual.n_links.tolist() == adjacency.sum(axis=1).tolist()
    assert dict(zip(actual.vec_id, actual.component_id)) == find_connected_components(
        range(len(labels)), zip(*adjacency.nonzero())
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    singletons = (
        [(vector, 1) for vector in invalid_vectors * 2]
        + [([1.0, 1.0], None)] * 2
        + [([1.0, 1.0], 2), ([1.0] * 3, 1)]
    )
    duplicates = [
        (51, [1e300, 1e300], 1),
        (52, [1e-300, 1.1e-300], 1),
        *[(53, [1.0, 1.0], 1)] * 2,
        (None, [2.0, 2.0], 1),
    ]
    rows = [(n, *row) for n, row in enumerate(singletons)] + duplicates
    expected = [(n, 0, n, True) for n in range(len(singletons))] + [
        (row[0], 4, 51, row[0] == 51) for row in duplicates
    ]
    actual = link_near_duplicates(make_df(spark, rows, SCHEMA)).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [3.0], 1)]])
def test_handles_empty_or_single_row_input(spark, rows):
    assert link_near_duplicates(make_df(spark, rows, SCHEMA)).collect() == [
        (1, 0, 1, True)
    ] * len(rows)
