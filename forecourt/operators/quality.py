"""Data quality checks to run on the landing table before relying on its averages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType

from forecourt.config import GROUP_KEYS
from forecourt.functions.prices import finite_or_null, is_positive_finite
from forecourt.functions.text import is_blank


def profile_table(df: DataFrame) -> DataFrame:
    """Profile each column with exact counts of nulls, distinct values, the most frequent value and blanks.

    All columns are profiled in one scan. Values are unpivoted into one column per data type, so none
    is cast to string, and frequent values are partially aggregated before the shuffle.
    """
    cells = _unpivot_cells(df)
    value_columns = cells.columns[1:]
    value_counts = cells.groupBy(*cells.columns).count()
    # Add a zero count per column so that every column appears in the profile even if the table is empty.
    zero_counts = df.sparkSession.range(len(df.columns)).selectExpr(
        "int(id) AS column_no", "0 AS count"
    )
    string_value = col(value_columns[0])
    count = col("count")
    is_not_null = greatest(
        lit(False), *(col(name).isNotNull() for name in value_columns)
    )
    is_string = lit([field.dataType == StringType() for field in df.schema])[
        col("column_no")
    ]
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_no")
        .agg(
            lit(df.columns)[col("column_no")].alias("column_name"),
            F.sum(count).alias("n_rows"),
            F.sum(when(is_not_null, 0).otherwise(count)).alias("n_null"),
            count_if(is_not_null).alias("n_distinct"),
            F.max(when(is_not_null, count).otherwise(0)).alias("top_count"),
            when(
                is_string, F.sum(when(is_blank(string_value), count).otherwise(0))
            ).alias("n_blank"),
            F.max(length(string_value)).alias("max_length"),
        )
        .drop("column_no")
    )


def _unpivot_cells(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with ``column_no`` followed by one value column per data type, string first."""
    dtypes = dict.fromkeys([StringType(), *(field.dataType for field in df.schema)])
    cells = []
    for column_no, field in enumerate(df.schema):
        values = (
            df[column_no] if field.dataType == dtype else lit(None).cast(dtype)
            for dtype in dtypes
        )
        value_columns = (value.alias(f"slot_{i}") for i, value in enumerate(values))
        cells.append(struct(lit(column_no).alias("column_no"), *value_columns))
    return df.select(inline(array(*cells)))


def assess_uploads(listings: DataFrame, max_invalid_ratio: float = 0.25) -> DataFrame:
    """Count each upload's invalid rows, and accept it if their share is at most ``max_invalid_ratio``."""
    has_invalid_key = coalesce(
        is_blank(col("make")) | is_blank(col("country")), lit(True)
    )
    has_invalid_price = coalesce(~is_positive_finite(col("price")), lit(True))
    return (
        listings.groupBy("upload_id")
        .agg(
            F.count("*").alias("n_rows"),
            count_if(has_invalid_key).alias("n_bad_key"),
            count_if(has_invalid_price).alias("n_bad_price"),
            count_if(has_invalid_key | has_invalid_price).alias("n_bad"),
        )
        .withColumn("accepted", col("n_bad") <= col("n_rows") * max_invalid_ratio)
    )


def deduplicate_summary(summary: DataFrame) -> DataFrame:
    """Deduplicate the summary to one row per group and date, with its original row count and the price to keep.

    The latest run cannot be identified, so the largest finite price is kept, if there is one.
    """
    price = finite_or_null(col("avg_price"))
    return summary.groupBy(*GROUP_KEYS, "ingest_date").agg(
        F.count("*").alias("n_rows"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        coalesce(F.max(price), F.max("avg_price")).alias("kept_price"),
    )
