"""A k-nearest-neighbours (k-NN) document quality classifier.

Each document is represented as a TF-IDF vector of hashed words and word shapes. A word shape encodes case,
length, the last character's class and whether the word repeats the previous one, which are language-independent
signals of low quality. Latent semantic analysis (LSA) reduces the dimensionality. The labelled vectors are
broadcast and compared with every document by batched matrix multiplication, so the search is exact.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.llm.batches import with_text_columns
from forecourt.llm.hashing import hash_to_buckets
from forecourt.llm.statistics import (
    count_bucket_frequencies,
    sample_documents,
    cap_repeats_per_document,
)
from forecourt.llm.vectors import as_lists, as_matrix, normalize_rows
from forecourt.llm.words import tokenize_whitespace

_BUCKET_BITS = 9
_N_TERMS = 2 << _BUCKET_BITS
_LENGTH_STEPS = (2, 4, 6, 10, 20)
_SIMILARITY_EXPONENT = 4
_TIE_TOLERANCE = 1e-9

# Lookup table by byte value: letters and digits map to their character class, punctuation maps to itself.
_SHAPES = np.arange(256, dtype=np.uint64)
_SHAPES[ord("a") : ord("z") + 1] = _SHAPES[0x80:] = ord("a")
_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_SHAPES[ord("0") : ord("9") + 1] = ord("0")


class QualityModel(NamedTuple):
    """The LSA ``projection`` of term weights, the normalized training ``vectors`` and their ``labels``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality(
    docs: DataFrame, labels: DataFrame, dimensions: int = 48, max_examples: int = 8_000
) -> QualityModel:
    """Fit the LSA model on at most ``max_examples`` of the ``docs`` that have a ``label`` in ``labels``.

    This limits the broadcast training vectors to ``max_examples * dimensions`` values. Document frequencies
    are computed over all ``docs``. Null labels, null ids and labels of unknown documents are ignored, and
    duplicate rows count once. Any label other than 1 means low quality.
    """

    def extract_frequency_buckets(texts: pa.Array) -> np.ndarray:
        return np.append(
            cap_repeats_per_document(*_extract_terms(texts), _N_TERMS),
            np.full(len(texts), _N_TERMS),
        )

    def compute_weights(texts: pa.Array) -> list[pa.Array]:
        return [as_lists(_term_weights(texts).astype(np.float32))]

    doc_counts = count_bucket_frequencies(docs, extract_frequency_buckets, _N_TERMS + 1)
    idf = 1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))
    sample = sample_documents(docs, labels.select("doc_id", "label"), max_examples)
    examples = (
        with_text_columns(sample, compute_weights, "weights array<float>")
        .toArrow()
        .sort_by("doc_id")
    )
    tf_matrix = as_matrix(examples["weights"], _N_TERMS, np.float32)
    tfidf = normalize_rows(tf_matrix * idf.astype(np.float32))
    components = np.linalg.eigh(tfidf.T @ tfidf).eigenvectors[:, -dimensions:]
    projection = idf[:, None] * components
    return QualityModel(
        projection,
        normalize_rows(tf_matrix @ projection),
        examples["label"].to_numpy() == 1,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 9
) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row: the similarity-weighted fraction of high-quality neighbours.

    The score depends only on the full ``text``. Examples tied with the k-th neighbour are included. Texts that
    are null, empty or similar to no example get the training set's positive rate, or 0.5 if that set is empty.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        projection, vectors, labels = broadcast_model.value
        return [
            predict_knn(
                normalize_rows(_term_weights(texts) @ projection),
                vectors,
                labels,
                neighbours,
            )
        ]

    return with_text_columns(docs.select("doc_id", "text"), score_batch, "score double")


def predict_knn(
    queries: np.ndarray, vectors: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Average the ``labels`` of each query's nearest ``vectors``, weighted by a power of the cosine similarity."""
    if not len(labels):
        return np.full(len(queries), 0.5)
    similarities = queries @ vectors.T
    kth_index = -min(neighbours, len(labels))
    kth_similarity = np.partition(similarities, kth_index, axis=1)[:, kth_index, None]
    rows, cols = np.nonzero(
        similarities >= np.maximum(kth_similarity - _TIE_TOLERANCE, _TIE_TOLERANCE)
    )
    weights = similarities[rows, cols] ** _SIMILARITY_EXPONENT
    positive, total = (
        np.bincount(rows, votes, len(queries))
        for votes in (weights * labels[cols], weights)
    )
    return np.divide(
        positive, total, out=np.full(len(queries), labels.mean()), where=total > 0
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each term occurrence's document index and bucket. Words use the lower buckets, shapes the upper."""
    words = tokenize_whitespace(texts)
    hashes = words.hashes()
    is_repeat = np.zeros(len(hashes), np.uint64)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    length_bins = np.searchsorted(
        _LENGTH_STEPS, words.stops - words.starts, "right"
    ).astype(np.uint64)
    first_class = _SHAPES[words.data[words.starts]]
    last_class = _SHAPES[words.data[words.stops - 1]]
    shapes = first_class << 16 | last_class << 8 | length_bins << 1 | is_repeat
    buckets = np.concatenate(
        (
            hash_to_buckets(hashes, _BUCKET_BITS),
            hash_to_buckets(shapes, _BUCKET_BITS) + _N_TERMS // 2,
        )
    )
    return np.tile(words.owners, 2), buckets


def _term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the term counts, so a vector's direction is independent of text length."""
    doc_indices, buckets = _extract_terms(texts)
    return np.sqrt(
        np.bincount(doc_indices * _N_TERMS + buckets, minlength=len(texts) * _N_TERMS)
    ).reshape(-1, _N_TERMS)
