"""Helpers for processing Arrow batches in chunks to limit per-task memory usage."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 256


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about :data:`CHUNK_BYTES` in ``column``. Oversized values are never split."""
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(),
            CHUNK_BYTES // CHUNK_ROWS,
        )
        for start, stop in pairwise(run_bounds(np.cumsum(sizes) // CHUNK_BYTES)):
            yield batch.slice(start, stop - start)


def with_text_columns(
    docs: DataFrame, compute: Callable[[pa.Array], Sequence], added_ddl: str
) -> DataFrame:
    """Replace ``text`` with the columns declared in ``added_ddl`` by applying ``compute`` to each chunk of texts."""
    passthrough_schema = docs.drop("text").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(added_ddl)])
    arrow_schema = to_arrow_schema(schema)
    passthrough_columns = passthrough_schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            yield pa.record_batch(
                [*chunk.select(passthrough_columns).columns, *compute(chunk["text"])],
                arrow_schema,
            )

    return docs.mapInArrow(process_partition, schema)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the numeric ``key`` so that no group spans multiple batches.

    Each output batch ends at the first group boundary where it has at least ``min_rows`` rows.
    """
    pending: list[pa.RecordBatch] = []
    n_pending, last_key = 0, None
    for batch in batches:
        keys, offset = batch[key].to_numpy(), 0
        for start in run_bounds(keys)[:-1].tolist():
            if n_pending + start - offset >= min_rows and (
                start or keys[0] != last_key
            ):
                yield pa.concat_batches([*pending, batch.slice(offset, start - offset)])
                pending, n_pending, offset = [], 0, start
        if len(keys):
            pending.append(batch.slice(offset))
            n_pending = n_pending + len(keys) - offset
            last_key = keys[-1]
    if pending:
        yield pa.concat_batches(pending)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the exclusive end of the last run."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1], [True])))


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    lengths = stops - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices)) + (stops - np.cumsum(lengths))[range_indices],
    )
