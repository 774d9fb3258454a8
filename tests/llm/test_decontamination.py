"""Test alignment against a reference Smith-Waterman, and detection of injected synthetic benchmark items."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.alignment import align
from forecourt.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import apply_random_edits, make_df, prose

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_alignment_score(item, passage):
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            scores[i + 1][j + 1] = max(
                0,
                scores[i][j] + (2 if a == b else -1),
                scores[i][j + 1] - 1,
                scores[i + 1][j] - 1,
            )
    return max(map(max, scores))


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 4), max_size=30)
)
def test_alignment_returns_optimal_score_and_span(item, passage):
    score, start, stop = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:stop])
    )


def test_contamination_matches_brute_force(spark, no_broadcast):
    rng = random.Random(7)
    items = [prose(rng, n_words) for n_words in (20, 30, 45, 60)]
    texts = [prose(rng, 60) for _ in range(30)]
    texts += [
        f"{prose(rng, n)} {apply_random_edits(rng, items[n % 4], n // 8)} {prose(rng, 9)}"
        for n in range(60)
    ]
    scores = {
        (doc_id, item_id): reference_alignment_score(item.split(), text.split()) / 2
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    sizes = [len(item.split()) for item in items]
    expected = {
        pair: score / sizes[pair[1]]
        for pair, score in scores.items()
        if score >= min(sizes[pair[1]] / 2, 13)
    }
    actual = find_contamination(
        make_df(spark, list(enumerate(texts))),
        make_df(spark, list(enumerate(items)), ITEMS_SCHEMA),
    )
    assert {
        (row.doc_id, row.item_id): row.similarity for row in actual.collect()
    } == expected
    assert len(expected) > 55


def test_handles_edge_case_rows(spark):
    rng = random.Random(8)
    item, filler = prose(rng, 40), prose(rng, 50_000)
    items = make_df(
        spark,
        [
            (1, item),
            (1, item),
            (2, None),
            (3, ""),
            (4, "ba be bi"),
            (None, filler[-300:]),
        ],
        ITEMS_SCHEMA,
    )
    reformatted = "“" + item.upper().replace(" ", ",\n") + "”"
    rows = [
        (1, f"{filler[:-400]} {item}"),
        (2, reformatted),
        (2, reformatted),
        (None, item),
        (3, None),
        (4, ""),
    ]
    docs = make_df(
        spark,
        [*rows, (5, " ".join(item.split()[:8])), (6, "ba be bi"), (7, filler[-300:])],
    )
    start = len(filler[:-400].split())
    n_tail = len(filler[-300:].split())
    expected = [
        (1, 1, 1.0, start, start + 40),
        (2, 1, 1.0, 0, 40),
        (7, None, 1.0, 0, n_tail),
        (None, 1, 1.0, 0, 40),
    ]
    assert (
        sorted(map(tuple, find_contamination(docs, items).collect()), key=str)
        == expected
    )

    filtered_df = drop_contaminated(docs, items)
    assert filtered_df.columns == docs.columns
    assert {row.doc_id for row in filtered_df.collect()} == {None, 3, 4, 5, 6}


def test_short_items_require_full_match_and_rare_words(spark):
    # Synthetic items: four with rare words and one with only common words.
    items = [
        "quartz vexes jolly sphinx daily",
        "fjord nymph waltz",
        "zebu xylem",
        "ba gnu be yak",
        "ba be bi",
    ]
    filler = prose(random.Random(9), 200_000)
    texts = [
        *items,
        f"{filler} Fjord, nymph waltz! Zebu xylem.",
        "quartz vexes jolly sphinx",
        "ba gnu be ko yak",
    ]
    actual = find_contamination(
        make_df(spark, list(enumerate(texts))),
        make_df(spark, list(enumerate(items)), ITEMS_SCHEMA),
    )
    standalone_matches = [
        (n, n, 1.0, 0, len(item.split())) for n, item in enumerate(items[:4])
    ]
    embedded_matches = [(5, 1, 1.0, 200_000, 200_003), (5, 2, 1.0, 200_003, 200_005)]
    assert sorted(map(tuple, actual.collect())) == standalone_matches + embedded_matches


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(
        make_df(spark, []), make_df(spark, [(1, "a b c d e f g")], ITEMS_SCHEMA)
    ).isEmpty()
    assert find_contamination(
        make_df(spark, [(1, "a b c d e f g")]), make_df(spark, [], ITEMS_SCHEMA)
    ).isEmpty()
