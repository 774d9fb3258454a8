"""Toxicity classifier trained with positive-unlabelled (PU) learning.

Moderators confirm toxic documents, but there are no confirmed negatives. PU learning estimates the risk on
the negative class as the risk on unlabelled data minus the contribution of its positives. A flexible
model can drive that estimate below zero by overfitting the positives, so it is clamped at zero (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", NeurIPS 2017).

The model is linear in term frequencies, where terms are words, word prefixes and word suffixes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from forecourt.llm.batches import with_text_columns
from forecourt.llm.hashing import PrefixHashes, hash_to_buckets
from forecourt.llm.selection import exclude_doc_ids
from forecourt.llm.statistics import (
    count_bucket_frequencies,
    sample_documents,
    cap_repeats_per_document,
)
from forecourt.llm.words import tokenize_normalized
from forecourt.workspace import store

_BUCKET_BITS = 20
_N_BUCKETS = 1 << _BUCKET_BITS
_STEM_BYTES = (4, 6)
_ENDING_BYTES = 4
_SMOOTHING_WORDS = 100
_MAX_TERM_COUNT_PER_TEXT = 6
_MIN_EVIDENCE = 8.0
_WEIGHT_PENALTY = 0.0002


class ToxicityModel(NamedTuple):
    """Hashed ``terms``, their weights (log odds per occurrence per 100 words) and the bias."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


class CooMatrix(NamedTuple):
    """Sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def scores(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return the sigmoid of each row's weighted sum plus the bias."""
        weighted_sums = np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )
        return 0.5 + 0.5 * np.tanh((weighted_sums + bias) / 2)

    def mean_score(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss with all rows treated as negative, and its gradient (weights, then bias)."""
        scores = self.scores(parameters[:-1], parameters[-1])
        logit_grads = scores * (1 - scores) / len(scores)
        weight_grads = np.bincount(
            self.columns, self.values * logit_grads[self.rows], self.shape[1]
        )
        return scores.mean(), np.append(weight_grads, logit_grads.sum())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_examples: int = 10_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Fit the model with documents whose ``label`` in ``labels`` is 1 as positives and all ``docs`` as unlabelled.

    No document is used as a negative example. ``prior`` is the toxic fraction of the corpus. It defaults to the
    fraction among labelled documents plus two standard errors: underestimating it reduces recall, while the
    non-negative risk tolerates a slight overestimate. Set it explicitly if only toxic documents are labelled.

    Training uses up to ``max_examples`` documents each from the positive and unlabelled sets, and up to
    ``max_terms`` terms that are most significantly overrepresented in the positives relative to the corpus.

    Null labels, null ids and labels of unknown documents are ignored, and duplicate rows count once.
    If there are no positives, the model scores every document as zero.
    """
    valid_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .distinct()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    pos_rate, n_labelled = valid_labels.agg(
        avg((col("label") == 1).cast("double")), count("*")
    ).first()
    if not pos_rate:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
    prior = prior or min(
        pos_rate
        + 2 * np.sqrt(pos_rate * (1 - pos_rate) * (1 / n_labelled + 1 / max_examples)),
        1.0,
    )
    toxic_ids = valid_labels.filter(col("label") == 1).select("doc_id")
    toxic = store(sample_documents(docs, toxic_ids, max_examples), "toxic-examples")
    terms = _select_discriminative_terms(
        toxic.select("text").distinct(), docs, prior, max_terms
    )
    unlabelled = sample_documents(docs, docs.select("doc_id"), max_examples)
    return ToxicityModel(
        terms,
        *minimize_risk(
            _collect_term_rates(toxic, terms),
            _collect_term_rates(unlabelled, terms),
            prior,
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for each row of ``docs``, based only on its full ``text``.

    Null and empty texts score the same as a text that contains none of the model's terms.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [
            _compute_term_rates(texts, model.terms).scores(model.weights, model.bias)
        ]

    return with_text_columns(docs.select("doc_id", "text"), score_batch, "score double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Drop all rows of any ``doc_id`` that has a text scoring at least ``threshold``. Rows with null ids are kept."""
    return exclude_doc_ids(
        docs, score_toxicity(docs, model).filter(col("score") >= threshold)
    )


def minimize_risk(
    positive: CooMatrix,
    unlabelled: CooMatrix,
    prior: float,
    steps: int = 400,
    learning_rate: float = 0.15,
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative PU risk with Adam and return the weights (constrained to be >= 0) and the bias.

    When the estimated negative-class risk is below zero, the step increases it instead of reducing the total risk.
    """
    parameters, moment1, moment2 = np.zeros((3, positive.shape[1] + 1))
    l2_penalty = np.append(
        np.full(positive.shape[1], _WEIGHT_PENALTY * prior / positive.shape[0]), 0.0
    )
    for step in range(1, steps + 1):
        pos_loss, pos_grad = positive.mean_score(parameters)
        unlabelled_loss, unlabelled_grad = unlabelled.mean_score(parameters)
        neg_risk = unlabelled_loss - prior * pos_loss
        neg_grad = unlabelled_grad - prior * pos_grad
        grad = (
            neg_grad - prior * pos_grad if neg_risk >= 0 else -neg_grad
        ) + l2_penalty * parameters
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        parameters -= (
            learning_rate
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        parameters[:-1] = parameters[:-1].clip(min=0)
    return parameters[:-1], float(parameters[-1])


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each term occurrence, and the word count of each text."""
    data, starts, stops, text_indices, n_words = tokenize_normalized(texts)
    prefix_hashes = PrefixHashes(data)
    spans = [(0, starts, stops), (_ENDING_BYTES, stops - _ENDING_BYTES, stops)]
    spans += [(size, starts, starts + size) for size in _STEM_BYTES]
    term_text_indices, hashes = [], []
    for term_type, (size, span_starts, span_stops) in enumerate(spans):
        eligible = np.flatnonzero(stops - starts > size)
        term_text_indices.append(text_indices[eligible])
        hashes.append(
            prefix_hashes.of(span_starts[eligible], span_stops[eligible])
            + np.uint64(term_type << 32)
        )
    return (
        np.concatenate(term_text_indices),
        hash_to_buckets(np.concatenate(hashes), _BUCKET_BITS),
        n_words,
    )


def _select_discriminative_terms(
    toxic: DataFrame, docs: DataFrame, prior: float, max_terms: int
) -> np.ndarray:
    """Return the sorted ids of the buckets most overrepresented in toxic texts, by Poisson log-likelihood ratio."""

    def extract_buckets(texts: pa.Array) -> np.ndarray:
        return cap_repeats_per_document(
            *_extract_terms(texts)[:2], _N_BUCKETS, _MAX_TERM_COUNT_PER_TEXT
        )

    toxic_freq = count_bucket_frequencies(toxic, extract_buckets, _N_BUCKETS)
    corpus_freq = count_bucket_frequencies(docs, extract_buckets, _N_BUCKETS)
    candidates = np.flatnonzero(toxic_freq > _MAX_TERM_COUNT_PER_TEXT)
    observed = toxic_freq[candidates]
    expected = corpus_freq[candidates] * (toxic_freq.sum() / max(corpus_freq.sum(), 1))
    # Lift is at most 1 / prior, even for a term that occurs only in toxic texts.
    lift = (observed / expected).clip(1, 1 / prior)
    log_likelihood_ratio = observed * np.log(lift) - (lift - 1) * expected
    top_indices = np.argsort(-log_likelihood_ratio, kind="stable")[:max_terms]
    return np.sort(
        candidates[top_indices[log_likelihood_ratio[top_indices] >= _MIN_EVIDENCE]]
    )


def _compute_term_rates(texts: pa.Array, terms: np.ndarray) -> CooMatrix:
    """Compute term frequencies per 100 words. Text lengths are smoothed so that a single word cannot dominate."""
    text_indices, buckets, n_words = _extract_terms(texts)
    in_vocabulary = np.isin(buckets, terms, kind="table")
    keys, counts = np.unique(
        text_indices[in_vocabulary] * _N_BUCKETS + buckets[in_vocabulary],
        return_counts=True,
    )
    rows = keys // _N_BUCKETS
    columns = np.searchsorted(terms, keys % _N_BUCKETS)
    return CooMatrix(
        rows,
        columns,
        100 * counts / (n_words[rows] + _SMOOTHING_WORDS),
        (len(texts), len(terms)),
    )


def _collect_term_rates(sample: DataFrame, terms: np.ndarray) -> CooMatrix:
    """Collect the term rates of a bounded sample to the driver. The texts stay on the executors."""

    def featurize_batch(texts: pa.Array) -> list[pa.Array]:
        rates = _compute_term_rates(texts, terms)
        offsets = np.searchsorted(rates.rows, np.arange(len(texts) + 1))
        return [
            pa.ListArray.from_arrays(offsets, values)
            for values in (rates.columns, rates.values)
        ]

    features = with_text_columns(
        sample, featurize_batch, "columns array<bigint>, rates array<double>"
    )
    _, columns, rates = (
        column.combine_chunks()
        for column in features.toArrow().sort_by("doc_id").columns
    )
    rows = columns.value_parent_indices().to_numpy()
    return CooMatrix(
        rows,
        columns.flatten().to_numpy(),
        rates.flatten().to_numpy(),
        (len(columns), len(terms)),
    )
