"""Smith-Waterman local alignment of two sequences of words."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The best alignment score and its half-open range of word positions in the passage."""

    score: int
    start: int
    stop: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment of ``item`` in ``passage``. Ties go to the first one completed."""
    score, item_stop, stop = _find_best_alignment_end(item, passage)
    _, _, length = _find_best_alignment_end(
        item[:item_stop][::-1], passage[:stop][::-1]
    )
    return Alignment(score, stop - length, stop)


def _find_best_alignment_end(
    item: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Return the best alignment's score and its end positions in ``item`` and ``passage``.

    Only one row of the scoring matrix is kept in memory. Horizontal gaps are computed as a running
    maximum of scores offset by the cumulative gap penalty.
    """
    gap_offsets = -GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for n_words, word in enumerate(item, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        row = np.maximum.accumulate(np.maximum(row, 0) + gap_offsets) - gap_offsets
        end = int(row.argmax())
        if row[end] > best[0]:
            best = (int(row[end]), n_words, end)
    return best
