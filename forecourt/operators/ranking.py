"""Global row numbering that avoids the single-task bottleneck of an unpartitioned window."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, shiftright

from forecourt.workspace import materialize

_ROW_BITS = 33


def with_global_rank(
    df: DataFrame, rank_col: str, *order_by: Column | str
) -> DataFrame:
    """Add a 1-based row number by ``order_by``: the row's index in its range partition plus the partition's offset."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(rank_col, monotonically_increasing_id())
    )
    partition_id = shiftright(rank_col, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    return sorted_df.withColumn(
        rank_col, lit(list(offsets))[partition_id] + col(rank_col) % (1 << _ROW_BITS)
    )
