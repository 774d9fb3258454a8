"""Test SimHash against a bitwise reference implementation, and the candidate join against all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from forecourt.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpora import (
    apply_random_edits,
    make_df,
    find_connected_components,
    prose,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[pos : pos + 3]) for pos in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def flip_random_bits(rng, value, bit_positions, n_bits):
    return (
        (value ^ sum(1 << bit for bit in rng.sample(bit_positions, n_bits))) + 2**63
    ) % 2**64 - 2**63


def assert_finds_all_pairs(spark, fingerprints, max_distance):
    actual = find_near_duplicate_pairs(
        spark.createDataFrame(
            [(value,) for value in fingerprints], "fingerprint bigint"
        ),
        max_distance,
    )
    expected = {
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if distance(*pair) <= max_distance
    }
    assert expected and set(map(tuple, actual.collect())) == expected


@pytest.mark.parametrize("max_distance", [1, 3, 6])
def test_finds_all_pairs_within_hamming_distance(spark, max_distance):
    rng = random.Random(4)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    flip_counts = list(range(max_distance + 2)) * 3
    assert_finds_all_pairs(
        spark,
        {flip_random_bits(rng, c, range(64), n) for c in centres for n in flip_counts},
        max_distance,
    )


def test_finds_all_pairs_when_skewed_join_key_is_split_into_blocks(spark):
    rng = random.Random(5)
    assert_finds_all_pairs(
        spark, {flip_random_bits(rng, 12345, range(32, 64), 4) for _ in range(1_500)}, 3
    )


def test_groups_near_duplicates_with_edge_case_rows(spark, no_broadcast):
    rng = random.Random(6)
    base_text = prose(rng, 1_500)
    texts = [apply_random_edits(rng, base_text, n // 3) for n in range(30)] + [
        prose(rng, n) for n in (1, 2, 3, 4, 40_000)
    ]
    texts += [
        None,
        "",
        " \t\n",
        "One\vTWO  three",
        "one two three",
        "É b c",
        "é b c",
        "one\u00a0two three",
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, base_text)]
    fingerprints = [reference_simhash(text) for text in texts]
    edges = (
        pair
        for pair in combinations(range(len(texts)), 2)
        if distance(*(fingerprints[n] for n in pair)) <= 3
    )
    components = find_connected_components(range(len(texts)), edges)
    expected = [
        (doc_id, fingerprints[texts.index(text)], components[texts.index(text)])
        for doc_id, text in rows
    ]
    docs = make_df(spark, rows)
    actual = group_near_duplicates(docs).collect()
    assert Counter(
        (doc_id, value % 2**64, component_id) for doc_id, value, component_id in actual
    ) == Counter(expected)
    assert len(set(fingerprints)) > len(set(components.values()))

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert {row.doc_id for row in deduplicated_df.collect()} == {
        None,
        *components.values(),
    }


def test_handles_empty_input(spark):
    assert group_near_duplicates(make_df(spark, [])).isEmpty()
