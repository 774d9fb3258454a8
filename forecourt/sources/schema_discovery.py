"""Infer column names and types from uploaded files with schema drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    desc,
    get,
    inline_outer,
    length,
    lit,
    ltrim,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from forecourt.config import GROUP_KEYS
from forecourt.functions.csv_text import PLAIN_NUMBER_PATTERN, unquote
from forecourt.sources.csv_files import (
    LANDING_SCHEMA,
    explode_records,
    files_with_required_columns,
    position_in_header,
)

MAX_COLUMNS = 10_000

COUNTS_SCHEMA = "column_name string, n_files bigint, n_values bigint, n_numeric bigint, any_double boolean, width int"

_LONG_DIGITS = 18
_TYPES = {"string": StringType(), "double": DoubleType(), "bigint": LongType()}


def count_values(files: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Count the values in each column of the CSV files that have ``make`` and ``country`` columns.

    Results are grouped by column name and the ``per`` columns. ``width`` is the field count of the narrowest
    header containing the column.
    """
    is_continuation = col("continued") if "continued" in files.columns else lit(False)
    width = when(~is_continuation, size("header")).alias("width")
    column_positions = transform(
        array_distinct("header"),
        lambda name: struct(
            name.alias("column_name"), position_in_header(name).alias("at")
        ),
    )
    cells = (
        explode_records(
            files_with_required_columns(files, GROUP_KEYS).select(
                *per, "body", width, column_positions.alias("columns")
            )
        )
        .select(*per, "width", "record_no", "fields", inline_outer("columns"))
        .withColumn("text", unquote(get("fields", col("at"))))
    )
    text = col("text")
    needs_double = text.contains(".") | (length(ltrim(text, lit("-"))) > _LONG_DIGITS)
    cell_type = (
        when(col("record_no") == 0, "name")
        .when(
            text.rlike(PLAIN_NUMBER_PATTERN),
            when(needs_double, "double").otherwise("bigint"),
        )
        .when(text != "", "string")
    )
    return (
        cells.withColumns(
            {"kind": cell_type, "width": when(col("record_no") == 0, col("width"))}
        )
        .groupBy(*per, "column_name")
        .agg(
            count("width").alias("n_files"),
            count_if(col("kind") != "name").alias("n_values"),
            count_if(col("kind").isin("double", "bigint")).alias("n_numeric"),
            bool_or(col("kind") == "double").alias("any_double"),
            F.min("width").alias("width"),
        )
    )


def build_column_profile(counts: DataFrame) -> DataFrame:
    """Aggregate value counts into one row per column, with its inferred ``data_type``.

    A column is numeric if at least 90% of its values are, so a few prices like ``POA`` do not make
    it a string column.
    """
    sum_aggs = (
        F.sum(name).alias(name) for name in ("n_files", "n_values", "n_numeric")
    )
    min_max_aggs = F.max("any_double").alias("any_double"), F.min("width").alias(
        "width"
    )
    totals = counts.groupBy("column_name").agg(*sum_aggs, *min_max_aggs)
    is_string = (col("n_values") == 0) | (col("n_numeric") * 10 < col("n_values") * 9)
    data_type = (
        when(is_string, "string").when(col("any_double"), "double").otherwise("bigint")
    )
    return totals.withColumn("data_type", data_type).drop("any_double")


def table_schema(profile: DataFrame) -> StructType:
    """Build a table schema from a column profile, with core columns first and the rest by descending frequency.

    The schema is limited to :data:`MAX_COLUMNS` columns. A single header over that limit indicates
    unrecognised line endings, so names that appear only in such headers are excluded.
    """
    is_core = col("column_name").isin(LANDING_SCHEMA.names)
    eligible_columns = profile.filter(is_core | (col("width") <= MAX_COLUMNS))
    columns = eligible_columns.orderBy(~is_core, desc("n_files"), "column_name").take(
        MAX_COLUMNS
    )
    return StructType(
        [
            StructField(column.column_name, _TYPES[column.data_type])
            for column in columns
        ]
    )
