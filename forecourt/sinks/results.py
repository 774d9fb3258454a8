"""Export query results as CSV files that can be read back without data loss."""

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_json
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NullType,
    StructType,
    VariantType,
)

from forecourt.sinks.parquet import empty_frame

# RFC 4180 in UTF-8. An explicit line separator preserves carriage returns inside quoted fields.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def export_result(df: DataFrame, results_path: str, name: str) -> str:
    """Write ``df`` as CSV to the subdirectory ``name``, overwriting only that result, and return its location.

    Nulls are written as empty fields, empty strings as ``""``, nested values as JSON and binary values as
    hexadecimal. Duplicate column names get a suffix. Each task writes its own file.
    """
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(f"Not a valid result name: {name!r}")
    location = f"{results_path.rstrip('/')}/{name}"
    _prepare_for_csv(df).write.mode("overwrite").options(**_CSV_OPTIONS).csv(location)
    return location


def export_metrics(
    spark: SparkSession,
    metrics: Mapping[str, float | None],
    results_path: str,
    name: str,
) -> str:
    """Export named metrics, such as model errors, as a single-row result and return its location."""
    metrics_df = spark.range(1, numPartitions=1).select(
        *(lit(value).alias(label) for label, value in metrics.items())
    )
    return export_result(metrics_df, results_path, name)


def read_result(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read an exported result, given its original ``schema``.

    The CSV reader converts any string equal to ``nullValue`` to null, which by default includes ``""``.
    Using a random sentinel ensures that only unquoted empty fields are read as null.
    """
    template_df = _prepare_for_csv(empty_frame(spark, schema))
    reader = spark.read.schema(template_df.schema).options(
        **_CSV_OPTIONS, multiLine="true", mode="FAILFAST"
    )
    return (
        reader.option("nullValue", uuid.uuid4().hex)
        .csv(location)
        .drop(*template_df.columns[len(schema) :])
    )


def _prepare_for_csv(df: DataFrame) -> DataFrame:
    """Make ``df`` CSV-compatible. Pad single-column results so nulls do not become blank lines, which readers skip."""
    positional_df = df.toDF(*(f"column_{i}" for i in range(len(df.columns))))
    columns = [
        _serialize_nested(col(field.name), field.dataType)
        for field in positional_df.schema
    ]
    names = df.columns
    if len(columns) == 1:
        columns = [*columns, lit(None).cast("string")]
        names = [*names, "_"]
    return positional_df.select(*columns).toDF(*_deduplicate_names(names))


def _serialize_nested(value: Column, data_type: DataType) -> Column:
    match data_type:
        case ArrayType() | MapType() | StructType() | VariantType():
            return to_json(value)
        case BinaryType():
            return F.hex(value)
        case NullType():
            return value.cast("string")
    return value


def _deduplicate_names(names: list[str]) -> list[str]:
    unique_names: dict[str, str] = {}
    for name in names:
        while name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return list(unique_names.values())
