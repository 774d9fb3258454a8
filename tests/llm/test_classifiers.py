"""Test the toxicity and quality classifiers on documents with held-out labels."""

import random

import numpy as np
import pytest

from forecourt.llm.quality import fit_quality, score_quality, predict_knn
from forecourt.llm.toxicity import (
    CooMatrix,
    drop_toxic,
    fit_toxicity,
    minimize_risk,
    score_toxicity,
)
from forecourt.llm.vectors import normalize_rows
from tests.llm.corpora import make_df, insulting, prose

LABELS_SCHEMA = "doc_id bigint, label int"
EDGE_CASE_LABELS = [(None, 1), (7, None), (0, 1), (0, 1), (123_456, 1)]


def junk(chance, n_words):
    words = prose(chance, n_words).split()
    return chance.choice(
        [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * n_words]
    )


def test_toxicity_model_learns_without_negative_labels(spark):
    rng = random.Random(9)
    rows = [
        (n, (prose if n % 5 else insulting)(rng, rng.randint(30, 200)))
        for n in range(601)
    ]
    edge_cases = [
        (601, None),
        (602, ""),
        (603, prose(rng, 60_000)),
        (605, insulting(rng, 60_000)),
        rows[5],
    ]
    docs = make_df(spark, [*rows, *edge_cases, (None, rows[10][1])])
    model = fit_toxicity(
        docs,
        make_df(
            spark, [(n, 1) for n in range(0, 300, 5)] + EDGE_CASE_LABELS, LABELS_SCHEMA
        ),
        prior=0.2,
    )
    scored_rows = score_toxicity(docs, model).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == 607 and all(0 <= score <= 1 for score in scores.values())
    assert scores[601] == scores[602] and scores[None] == scores[10]
    assert {n for n in range(300, 606) if scores.get(n, 0) >= 0.7} == set(
        range(300, 606, 5)
    )

    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        n for n in scores if n is None or n % 5
    }


def test_negative_class_risk_is_not_driven_below_zero():
    """Each positive has a unique feature, so an unbounded risk estimate would fall to ``-prior``."""
    indices = np.arange(50)
    positive, unlabelled = (
        CooMatrix(indices, indices + offset, np.ones(50), (50, 100))
        for offset in (0, 50)
    )
    model = minimize_risk(positive, unlabelled, prior=0.3)
    assert (
        unlabelled.scores(*model).mean() - 0.3 * positive.scores(*model).mean() > -0.03
    )


def test_quality_model_detects_low_quality_text(spark):
    rng = random.Random(10)
    rows = [
        (n, (junk if n % 4 == 1 else prose)(rng, rng.randint(20, 200)))
        for n in range(400)
    ]
    edge_cases = [
        (500, None),
        (501, ""),
        (400, prose(rng, 60_000)),
        (401, junk(rng, 60_000)),
        rows[5],
    ]
    docs = make_df(spark, [*rows, *edge_cases, (None, rows[9][1])])
    model = fit_quality(
        docs,
        make_df(
            spark,
            [(n, int(n % 4 != 1)) for n in range(200)] + EDGE_CASE_LABELS,
            LABELS_SCHEMA,
        ),
    )
    scored_rows = score_quality(docs, model).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == 406 and len(model.labels) == 200
    assert scores[500] == scores[501] == 0.75 and scores[None] == pytest.approx(
        scores[9]
    )
    assert {n for n in range(200, 402) if scores[n] < 0.5} == set(range(201, 402, 4))


def test_knn_matches_brute_force():
    rng = np.random.default_rng(4)
    queries, vectors = (normalize_rows(rng.random((n, 5))) for n in (20, 100))
    labels = rng.random(100) < 0.5
    for query, score in zip(queries, predict_knn(queries, vectors, labels, 7)):
        similarities, neighbour_labels = zip(*sorted(zip(vectors @ query, labels))[-7:])
        assert score == pytest.approx(
            np.average(neighbour_labels, weights=np.power(similarities, 4))
        )


def test_knn_includes_all_tied_neighbours():
    assert predict_knn(
        np.ones((1, 1)), np.ones((4, 1)), np.array([True, False, False, False]), 1
    ).tolist() == [0.25]


@pytest.mark.parametrize(
    ("fit", "score", "expected"),
    [(fit_toxicity, score_toxicity, 0), (fit_quality, score_quality, 0.5)],
)
@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, None)]])
def test_returns_default_score_without_labels(spark, fit, score, expected, rows):
    docs = make_df(spark, rows)
    assert dict(
        score(docs, fit(docs, make_df(spark, [], LABELS_SCHEMA))).collect()
    ) == {n: expected for n, _ in rows}


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]
)
def test_handles_single_training_example_with_null_text(spark, fit, score):
    docs = make_df(spark, [(1, None)])
    assert (
        0
        <= score(docs, fit(docs, make_df(spark, [(1, 1)], LABELS_SCHEMA))).first().score
        <= 1
    )
