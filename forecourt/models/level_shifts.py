"""Change point detection that splits each price series into stable periods."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    arrow_udf,
    col,
    collect_list,
    exp,
    explode,
    lit,
    log,
    size,
    sort_array,
    struct,
    transform,
)

from forecourt.config import GROUP_KEYS
from forecourt.operators.series import price_levels


def find_stable_periods(summary: DataFrame, penalty: float = 0.05) -> DataFrame:
    """Segment each series to minimise the squared error of its log prices plus ``penalty`` per segment.

    A series has one price level per date, so it fits in a single row. Each series is solved independently.
    """
    log_sum = aggregate(col("stretch.log_price"), lit(0.0), lambda acc, x: acc + x)
    segments = transform(
        "spans", lambda span: F.slice("levels", span["start"] + 1, span["length"])
    )
    return (
        price_levels(summary)
        .groupBy(*GROUP_KEYS)
        .agg(
            sort_array(
                collect_list(struct("ingest_date", log("avg_price").alias("log_price")))
            ).alias("levels")
        )
        .withColumn("spans", _find_optimal_partition(col("levels.log_price"), penalty))
        .select(*GROUP_KEYS, explode(segments).alias("stretch"))
        .select(
            *GROUP_KEYS,
            array_min("stretch.ingest_date").alias("start_date"),
            array_max("stretch.ingest_date").alias("end_date"),
            size("stretch").cast("long").alias("n_levels"),
            exp(log_sum / size("stretch")).alias("typical_price"),
        )
    )


def _find_optimal_partition(values: Column, penalty: float) -> Column:
    """Segment ``values`` by optimal partitioning (Jackson et al., IEEE Signal Processing Letters, 2005).

    The dynamic programming step is vectorised across all series in an Arrow batch.
    """

    @arrow_udf("array<struct<start: int, length: int>>")
    def segment_series(series: pa.Array) -> pa.Array:
        lengths = series.value_lengths().to_numpy()
        max_length = lengths.max(initial=0)
        padded = np.zeros((len(series), max_length + 1))
        padded[:, 1:][
            np.arange(max_length) < lengths[:, None]
        ] = series.flatten().to_numpy()
        padded[:, 1:] -= padded[:, 1:2].copy()
        cum_sum = padded.cumsum(axis=1)
        cum_sum_sq = (padded**2).cumsum(axis=1)

        best_cost = np.zeros_like(padded)
        last_start = np.zeros(padded.shape, np.int32)
        for end in range(1, max_length + 1):
            seg_sum = cum_sum[:, [end]] - cum_sum[:, :end]
            seg_sum_sq = cum_sum_sq[:, [end]] - cum_sum_sq[:, :end]
            costs = (
                best_cost[:, :end]
                + seg_sum_sq
                - seg_sum**2 / np.arange(end, 0, -1)
                + penalty
            )
            last_start[:, end], best_cost[:, end] = costs.argmin(axis=1), costs.min(
                axis=1
            )

        def backtrack(starts: list[int], end: int) -> list[tuple[int, int]]:
            spans = []
            while end:
                spans.append((starts[end], end - starts[end]))
                end = starts[end]
            return spans

        span_type = pa.struct([("start", pa.int32()), ("length", pa.int32())])
        return pa.array(
            map(backtrack, last_start.tolist(), lengths.tolist()), pa.list_(span_type)
        )

    return segment_series(values)
