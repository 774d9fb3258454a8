"""Test suffix sorting against Python's sort, and substring deduplication against brute-force window counts."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.hashing import DEFAULT_HASH_BASE
from forecourt.llm.substring_dedup import remove_repeated_passages
from forecourt.llm.suffix_sort import Suffixes
from tests.llm.corpora import apply_random_edits, make_df, prose


def brute_force_substring_dedup(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[pos : pos + min_length]
        for text in texts
        for pos in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for pos in range(len(text) - min_length + 1):
            if window_counts[text[pos : pos + min_length]] > 1:
                duplicate_mask[pos : pos + min_length] = b"x" * min_length
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(spark, rows, min_length, **options):
    result = remove_repeated_passages(
        make_df(spark, rows), min_length, **options
    ).collect()
    actual = (
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    )
    assert Counter(actual) == Counter(brute_force_substring_dedup(rows, min_length))


# With a hash base of 1, all anagrams collide. The verification step must detect these collisions.
@pytest.mark.parametrize("base", [DEFAULT_HASH_BASE, 1])
@settings(deadline=None, max_examples=40)
@given(st.text("ab\0", min_size=1, max_size=60), st.integers(1, 12))
def test_all_suffixes_are_sorted(base, text, n_repeats):
    data = text.encode() * n_repeats
    starts = np.arange(len(data))
    suffix_array, lcp_array = Suffixes(
        data, starts, np.full(len(data), len(data)), base
    ).sort(np.zeros(len(data)))
    expected = sorted(data[start:] for start in starts)
    assert [data[start:] for start in suffix_array] == expected
    assert lcp_array.tolist() == [
        *(len(os.path.commonprefix(pair)) for pair in zip(expected, expected[1:])),
        -1,
    ]


def test_distinguishes_strings_that_collide_under_every_hash_base():
    thue_morse = bytes(97 + n.bit_count() % 2 for n in range(8192))
    halves = Suffixes(thue_morse, np.array([4096, 0]), np.array([8192, 4096]))
    assert [array.tolist() for array in halves.sort(np.zeros(2))] == [[1, 0], [0, -1]]


def test_handles_repeated_passages_duplicates_and_edge_case_rows(spark, no_broadcast):
    rng = random.Random(2)
    base_text = prose(rng, 500)
    passage = prose(rng, 120)
    long_text = prose(rng, 30_000)
    at_min, below_min = (
        prose(rng, 200).encode("ascii", "ignore").decode()[:n] for n in (400, 399)
    )
    texts = [apply_random_edits(rng, base_text, rng.randint(0, 8)) for _ in range(30)]
    texts += [f"{prose(rng, n)} {passage} {prose(rng, n)}" for n in range(0, 100, 10)]
    texts += [
        f"<{at_min}>",
        f"[{at_min}]",
        f"<{below_min}>",
        f"[{below_min}]",
        at_min[:200],
        at_min[200:],
    ]
    texts += [
        "a" * 400,
        "b" * 401,
        "spam " * 5_000,
        f"{long_text} {long_text[65_000:66_000]}",
        "",
        None,
    ]
    duplicate_text = prose(rng, 100)
    rows = [
        *enumerate(texts),
        (None, base_text),
        (None, prose(rng, 90)),
        (0, prose(rng, 90)),
        *[(99, duplicate_text)] * 2,
    ]
    assert_matches_brute_force(spark, rows, 400)


@pytest.mark.parametrize(("length", "max_bucket"), [(13, 5_000), (45, 3)])
def test_removes_dense_repeats_with_and_without_bucket_splitting(
    spark, length, max_bucket
):
    rng = random.Random(3)
    chunks = ["a" * (length // 13), "b" * (length // 13)]
    rows = [(n, "".join(rng.choices(chunks, k=rng.randint(0, 90)))) for n in range(60)]
    assert_matches_brute_force(spark, rows, length, max_bucket=max_bucket)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_df(spark, [])).isEmpty()
