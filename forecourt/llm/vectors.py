"""Conversions between Arrow list arrays and NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int = -1, dtype: type = np.float64
) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list. Pass ``width`` if the input may be empty."""
    return np.asarray(pc.list_flatten(lists), dtype).reshape(len(lists), width)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. All-zero rows are left unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return matrix / np.where(norms > 0, norms, 1)
