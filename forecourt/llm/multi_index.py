"""The inverted multi-index of Babenko and Lempitsky (CVPR 2012), for unit vectors.

Each half of a vector is quantised with its own codebook. Two codebooks of K codewords form a grid of K * K
cells, a much finer partition than a single codebook gives at the same cost.
"""

from typing import NamedTuple, Self

import numpy as np

from forecourt.llm.vectors import normalize_rows

_LLOYD_STEPS = 12


class MultiIndex(NamedTuple):
    """Codebooks for the ``first`` and ``second`` halves of a vector, with one codeword per row."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_codewords: int) -> Self:
        """Run k-means on each half of ``sample``, whose rows must be in random order."""
        return cls(
            *(
                _k_means(half, n_codewords)
                for half in np.hsplit(sample, [sample.shape[1] // 2])
            )
        )

    @property
    def n_cells(self) -> int:
        """The number of cells in the grid."""
        return len(self.first) * len(self.second)

    def nearest_cells(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each vector's ``n_probes`` nearest cells, closest first, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the next nearest cell is always the first unvisited cell in
        some row of the grid, so only that frontier is compared. The vectors must match the index's dimension.
        """
        split = self.first.shape[1]
        row_codes, row_distances = _nearest_codewords(
            vectors[:, :split], self.first, n_probes
        )
        column_codes, column_distances = _nearest_codewords(
            vectors[:, split:], self.second, n_probes
        )
        column_distances = np.pad(
            column_distances, ((0, 0), (0, 1)), constant_values=np.inf
        )
        frontier = row_distances + column_distances[:, :1]
        next_column = np.zeros(row_codes.shape, np.int64)
        vector_idx = np.arange(len(vectors))
        cells = np.empty((len(vectors), n_probes), np.int32)
        for probe in range(n_probes):
            row = frontier.argmin(axis=1)
            column = next_column[vector_idx, row]
            cells[:, probe] = (
                row_codes[vector_idx, row] * len(self.second)
                + column_codes[vector_idx, column]
            )
            next_column[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                row_distances[vector_idx, row]
                + column_distances[vector_idx, column + 1]
            )
        return cells

    def visits_for_recall(
        self, sample: np.ndarray, cosine: float, recall: float
    ) -> int:
        """Estimate the probes needed to reach ``recall`` on the hardest case: random pairs at exactly ``cosine``."""
        noise = np.random.default_rng(0).standard_normal(sample.shape)
        orthogonal = normalize_rows(
            noise - sample * (noise * sample).sum(axis=1, keepdims=True)
        )
        neighbors = cosine * sample + np.sqrt(1 - cosine**2) * orthogonal
        vector_idx = np.arange(len(sample))
        n_probes = 1
        while n_probes < self.n_cells:
            sample_cells = self.nearest_cells(sample, n_probes)
            neighbor_cells = self.nearest_cells(neighbors, n_probes)
            if (
                probes_target_cell(sample_cells, vector_idx, neighbor_cells[:, 0])
                | probes_target_cell(neighbor_cells, vector_idx, sample_cells[:, 0])
            ).mean() >= recall:
                return n_probes
            n_probes += 1 + n_probes // 4
        return self.n_cells


def probes_target_cell(
    cells: np.ndarray, probe_rows: np.ndarray, target_cells: np.ndarray
) -> np.ndarray:
    """For each row index in ``probe_rows``, check whether that row of ``cells`` contains its target cell."""
    found = np.zeros(len(probe_rows), bool)
    for probed_cells in cells.T:
        found |= probed_cells[probe_rows] == target_cells
    return found


def _distances(subvectors: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to each codeword, omitting the subvector's squared norm as it does not affect rank."""
    return (codebook**2).sum(axis=1) - 2 * subvectors @ codebook.T


def _nearest_codewords(
    subvectors: np.ndarray, codebook: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = _distances(subvectors, codebook)
    order = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return order, np.take_along_axis(distances, order, axis=1)


def _k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = points[:n_clusters].copy()
    for _ in range(_LLOYD_STEPS):
        assignments = _distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.add.at(sums, assignments, points)
        np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids
