"""Test spelling clusters and similar-upload detection against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from forecourt.operators import duplicates
from forecourt.operators.components import connected_components
from forecourt.operators.spelling import cluster_makes
from forecourt.queries.landing import make_spelling_clusters
from forecourt.sources.tables import read_table
from tests.builders import make_df, listing
from tests.comparison import assert_same_rows


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def are_linked(a: str, b: str) -> bool:
    a, b = sorted((make.strip(" ").lower() for make in (a, b)), key=len)
    within_one_edit = any(
        b[:i] + b[i + 1 :] in (a, a[:i] + a[i + 1 :]) for i in range(len(b))
    )
    return a == b or (len(a) >= 5 and within_one_edit)


def expected_clusters(makes) -> list[tuple]:
    counts = Counter(make for make in makes if make is not None)
    clusters = find_connected_components(
        counts, (pair for pair in combinations(counts, 2) if are_linked(*pair))
    )
    return [
        (
            make,
            counts[make],
            min(cluster, key=lambda member: (-counts[member], member)),
            len(cluster),
        )
        for make, cluster in clusters.items()
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((399, n) for n in range(200, 400))]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    expected = [
        (node, min(members))
        for node, members in find_connected_components(range(600), edges).items()
        if node != min(members)
    ]
    assert_same_rows(
        connected_components(make_df(spark, edges, "a int, b int")), expected
    )


def test_spelling_clusters_on_edge_case_names(spark):
    rng = random.Random(0)
    makes = ["".join(rng.choices("ab𝒱É", k=rng.randint(4, 7))) for _ in range(250)]
    makes += [
        None,
        "",
        " ",
        "Kia",
        " KIA ",
        "Kio",
        "abcde",
        "bacde",
        "x" * 63,
        "x" * 64,
        "x" * 65,
        "x" * 64 + "y",
        "ｚ",
    ]
    assert_same_rows(
        cluster_makes(make_df(spark, map(listing, makes), "listings")),
        expected_clusters(makes),
    )


def test_spelling_clusters_on_sample_data(spark, sample_dir):
    makes = [
        row.make
        for row in read_table(spark, sample_dir, "listings").select("make").collect()
    ]
    assert_same_rows(
        make_spelling_clusters(spark, sample_dir), expected_clusters(makes)
    )


@pytest.mark.parametrize("min_similarity", [0.5, 0.8])
def test_finds_all_similar_upload_pairs(spark, monkeypatch, min_similarity):
    monkeypatch.setattr(duplicates, "_ROWS_PER_BLOCK", 4)
    monkeypatch.setattr(duplicates, "_ADVERTS_PER_PACK", 3)
    rng, common_id = random.Random(0), -1
    inventories = [rng.sample(range(300), size) for size in (3, 4, 5, 9, 20, 60)]
    id_sets = [
        {common_id, *(a for a in rng.choice(inventories) if rng.random() < 0.9)}
        for _ in range(80)
    ]
    id_sets += [set(range(5))] * 15
    rows = [
        listing(upload_id=n, listing_id=listing_id)
        for n, ids in enumerate(id_sets)
        for listing_id in [*ids, None] * 2
    ]
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(id_sets), 2)
        if min(len(a), len(b)) >= 5 and len(a & b) / len(a | b) >= min_similarity
    ]
    assert_same_rows(
        duplicates.find_similar_uploads(
            make_df(spark, rows, "listings"), min_similarity
        ),
        expected,
    )
