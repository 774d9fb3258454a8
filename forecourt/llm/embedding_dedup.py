"""Near-duplicate embedding detection, using an inverted multi-index and exact cosine similarity verification.

Each vector is indexed in its nearest cell and also probes the next nearest cells, where it is compared with the
vectors indexed there. The probe count increases until recall, measured against brute force, reaches the target.
Each embedding dimension has its own index and probe count.

Pairs are never materialised as rows. Identical vectors are compared once, large cells are split into blocks,
and each block emits only a link count and one spanning forest edge per vector.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from forecourt.llm.clusters import find_connected_components, compute_spanning_edges
from forecourt.llm.multi_index import MultiIndex, probes_target_cell
from forecourt.llm.vectors import as_lists, as_matrix, normalize_rows
from forecourt.operators.joins import lookup_join
from forecourt.workspace import store

logger = logging.getLogger(__name__)

_POINT_KEYS = ["label", "embedding"]
_CELL_KEYS = ["label", "width", "cell"]
_POINTS_PER_CELL = 32
_SAMPLES_PER_CODEWORD = 32
_BATCH_ROWS = 2_048
_PROBE_BLOCK_RATIO = 4


def link_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    target_recall: float = 0.98,
    max_sample: int = 20_000,
    n_queries: int = 500,
    block_rows: int = 256,
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (links to other rows), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (true if that id is its own). Some links may be missed,
    subject to ``target_recall``, but there are no false positives.

    A row has no links if its label is null or its vector is null, empty, all zeros, or contains a null or
    non-finite value. Vectors of different dimensions are never linked. Duplicate rows link to each other. A row
    with a null id is linked as usual but is never kept. Other columns are ignored.

    For each dimension, the codebooks are fitted on at most ``max_sample`` vectors, and recall is measured for
    ``n_queries`` of them against all rows. ``block_rows`` limits the indexed vectors per comparison block.
    """
    rows = vectors.select("vec_id", "label", "embedding")
    valid_rows = rows.filter(
        col("label").isNotNull() & _is_finite_nonzero(col("embedding"))
    )
    points = store(
        valid_rows.groupBy(*_POINT_KEYS)
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("n_copies"))
        .withColumns(
            {"point": monotonically_increasing_id(), "width": size("embedding")}
        ),
        "points",
    )
    if points.isEmpty():
        links = rows.sparkSession.createDataFrame(
            [], "point bigint, n_links bigint, root bigint"
        )
    else:
        indexes = {
            dim: _tune_index(
                points,
                dim,
                max_label_size,
                threshold,
                target_recall,
                max_sample,
                n_queries,
            )
            for dim, max_label_size in _find_dimensions_to_index(points).items()
        }
        assigned = store(_with_probe_cells(points, indexes), "placed-points")
        links = store(_compare_in_cells(assigned, threshold, block_rows), "point-links")

    clustered = store(
        points.join(
            links.groupBy("point").agg(F.sum("n_links").alias("n_links")),
            "point",
            "left",
        )
        .join(
            find_connected_components(links.select("point", "root")).toDF(
                "point", "root"
            ),
            "point",
            "left",
        )
        .withColumns(
            {
                "root": coalesce("root", "point"),
                "n_links": zeroifnull("n_links") + col("n_copies") - 1,
            }
        ),
        "point-groups",
    )
    components = lookup_join(
        clustered,
        clustered.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )
    linked = lookup_join(
        rows,
        components.select(*_POINT_KEYS, "n_links", "component_id"),
        _POINT_KEYS,
        "left",
    )
    return linked.select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", coalesce(col("vec_id") == col("component_id"), lit(False)))


def _is_finite_nonzero(vector: Column) -> Column:
    return forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )


def _normalize_embeddings(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return float64 unit vectors. Scaling by the largest component first avoids overflow and underflow."""
    matrix = as_matrix(rows["embedding"])
    return normalize_rows(matrix / np.abs(matrix).max(axis=1, keepdims=True))


def _rebatch_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dim in pc.unique(batch["width"]):
            rows = batch.filter(pc.equal(batch["width"], dim))
            yield from (
                rows.slice(start, _BATCH_ROWS)
                for start in range(0, len(rows), _BATCH_ROWS)
            )


def _find_dimensions_to_index(points: DataFrame) -> dict[int, int]:
    """Map each dimension to the point count of its largest label, omitting those that fit in a single cell."""
    max_sizes = (
        points.groupBy("label", "width")
        .count()
        .groupBy("width")
        .agg(F.max("count").alias("count"))
    )
    return dict(max_sizes.filter(col("count") >= _POINTS_PER_CELL).collect())


def _tune_index(
    points: DataFrame,
    dim: int,
    max_label_size: int,
    threshold: float,
    target_recall: float,
    max_sample: int,
    n_queries: int,
) -> tuple[MultiIndex, int]:
    """Fit an index sized for the largest label of dimension ``dim`` and return it with its tuned probe count."""
    dim_points = points.filter(col("width") == dim).withColumn(
        "label", xxhash64("label")
    )
    sample = (
        dim_points.orderBy(xxhash64("label", "embedding")).limit(max_sample).toArrow()
    )
    n_codewords = max(
        1,
        min(
            math.isqrt(max_label_size // _POINTS_PER_CELL) + 1,
            len(sample) // _SAMPLES_PER_CODEWORD,
        ),
    )
    unit_vectors = _normalize_embeddings(sample)
    index = MultiIndex.fit(unit_vectors, n_codewords)
    n_probes = index.visits_for_recall(
        unit_vectors[-_BATCH_ROWS:], threshold, target_recall
    )
    while (
        recall := _measure_recall(
            dim_points, sample[:n_queries], index, n_probes, threshold
        )
    ) < target_recall:
        n_probes = min(2 * n_probes, index.n_cells)
    logger.info(
        "Length %d: visiting %d of %d cells, with a recall of %.3f",
        dim,
        n_probes,
        index.n_cells,
        recall,
    )
    return index, n_probes


def _measure_recall(
    points: DataFrame,
    queries: pa.Table,
    index: MultiIndex,
    n_probes: int,
    threshold: float,
) -> float:
    """Return the mean recall over queries that have at least one true match, or 1.0 if none do."""
    query_vectors = _normalize_embeddings(queries)
    labels = queries["label"].to_numpy()
    ids = queries["point"].to_numpy()
    query_cells = index.nearest_cells(query_vectors, n_probes)

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_true, n_found = np.zeros((2, len(ids)), np.int64)
        for rows in _rebatch_by_dimension(batches):
            row_vectors = _normalize_embeddings(rows)
            comparable = (labels[:, None] == rows["label"].to_numpy()) & (
                ids[:, None] != rows["point"].to_numpy()
            )
            query_idx, row_idx = np.nonzero(
                comparable & (query_vectors @ row_vectors.T >= threshold)
            )
            row_cells = index.nearest_cells(row_vectors, n_probes)
            is_found = probes_target_cell(
                query_cells, query_idx, row_cells[row_idx, 0]
            ) | probes_target_cell(row_cells, row_idx, query_cells[query_idx, 0])
            np.add.at(n_true, query_idx, 1)
            np.add.at(n_found, query_idx[is_found], 1)
        yield pa.record_batch(
            {"query": ids, "n_true": n_true, "n_found": n_found}
        ).filter(n_true > 0)

    match_counts = points.mapInArrow(
        count_matches, "query bigint, n_true bigint, n_found bigint"
    )
    recalls = match_counts.groupBy("query").agg(
        (F.sum("n_found") / F.sum("n_true")).alias("share")
    )
    return recalls.agg(coalesce(avg("share"), lit(1.0))).first()[0]


def _with_probe_cells(
    points: DataFrame, indexes: dict[int, tuple[MultiIndex, int]]
) -> DataFrame:
    """Add the ``cells`` to probe. Points of an unindexed dimension share one cell and are compared exhaustively."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_dimension(batches):
            if (dim := rows["width"][0].as_py()) in indexes:
                index, n_probes = indexes[dim]
                cells = index.nearest_cells(_normalize_embeddings(rows), n_probes)
            else:
                cells = np.zeros((len(rows), 1), np.int32)
            yield rows.append_column("cells", as_lists(cells))

    return points.mapInArrow(
        assign_cells, points.withColumn("cells", lit(None).cast("array<int>")).schema
    )


def _compare_in_cells(
    points: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Within each cell, compare every block of indexed vectors with every block of probe vectors."""
    indexed = points.withColumns({"cell": col("cells")[0], "at_home": lit(True)})
    members = indexed.unionByName(
        points.withColumn("cell", explode("cells")).withColumn("at_home", lit(False))
    )
    is_indexed = col("at_home")
    block_counts = members.groupBy(*_CELL_KEYS).agg(
        ceil(count_if(is_indexed) / block_rows).alias("n_rows"),
        ceil(count_if(~is_indexed) / (_PROBE_BLOCK_RATIO * block_rows)).alias(
            "n_columns"
        ),
    )

    def explode_block_ids(n_blocks: Column, is_partitioned: Column) -> Column:
        hashed_block = array(pmod(xxhash64("point"), n_blocks))
        return explode(
            when(is_partitioned, hashed_block).otherwise(sequence(lit(0), n_blocks - 1))
        )

    return (
        lookup_join(
            members,
            block_counts.filter(col("n_rows") * col("n_columns") != 1),
            _CELL_KEYS,
            "left",
        )
        .fillna(1, ["n_rows", "n_columns"])
        .filter(col("n_rows") > 0)
        .withColumn("row", explode_block_ids(col("n_rows"), is_indexed))
        .withColumn("column", explode_block_ids(col("n_columns"), ~is_indexed))
        .drop("n_rows", "n_columns", "first_id")
        .groupBy(*_CELL_KEYS, "row", "column")
        .applyInArrow(
            lambda block: _compare_block(block, threshold),
            "point bigint, n_links bigint, root bigint",
        )
    )


def _compare_block(block: pa.Table, threshold: float) -> pa.Table:
    """Return the link count and spanning forest root of each linked point in a block.

    Two points that probe each other's cells are compared twice, so the pair is counted only when the smaller
    point id is on the probe side.
    """
    is_indexed, points, n_copies = (
        block[name].to_numpy() for name in ("at_home", "point", "n_copies")
    )
    unit_vectors = _normalize_embeddings(block)
    cells = as_matrix(block["cells"], dtype=np.int32)
    probe_rows, index_rows = np.nonzero(
        unit_vectors[~is_indexed] @ unit_vectors[is_indexed].T >= threshold
    )
    probe_rows = np.flatnonzero(~is_indexed)[probe_rows]
    index_rows = np.flatnonzero(is_indexed)[index_rows]
    should_count = (points[probe_rows] < points[index_rows]) | ~probes_target_cell(
        cells, index_rows, cells[probe_rows, 0]
    )
    probe_rows = probe_rows[should_count]
    index_rows = index_rows[should_count]
    n_links = np.zeros(len(points), np.int64)
    roots = points.copy()
    np.add.at(n_links, probe_rows, n_copies[index_rows])
    np.add.at(n_links, index_rows, n_copies[probe_rows])
    child_rows, root_rows = compute_spanning_edges(probe_rows, index_rows)
    roots[child_rows] = points[root_rows]
    return pa.table({"point": points, "n_links": n_links, "root": roots}).filter(
        n_links > 0
    )
