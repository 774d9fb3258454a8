"""Parse uploaded CSV files into records.

The ``files`` argument must have ``upload_id``, ``object_key``, ``uploaded_at`` and ``body`` columns, as
provided by an :class:`~forecourt.sources.upload_folder.UploadFolder` or an archive table. Parsing
is a narrow transformation in the JVM: file contents are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    lit,
    lower,
    posexplode_outer,
    size,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from forecourt.functions.csv_text import (
    PLAIN_NUMBER_PATTERN,
    first_record,
    split_fields,
    split_records,
    parse_value,
    unquote,
)
from forecourt.functions.evaluation import pushdown_barrier
from forecourt.functions.object_keys import is_csv_key

LANDING_SCHEMA = StructType(
    [
        StructField("make", StringType()),
        StructField("country", StringType()),
        StructField("price", DoubleType()),
    ]
)

REJECTION_COLUMNS = ("reason", "refused_header")


def with_header(files: DataFrame, fold_case: bool = False) -> DataFrame:
    """Add ``header`` with the column names from each file's first record, or null if it has no records."""
    header_record = first_record(col("body"))
    names = transform(split_fields(col("header")), unquote)
    files_with_header = files.withColumn("header", pushdown_barrier(header_record))
    if fold_case:
        files_with_header = files_with_header.withColumn("header", lower("header"))
    return files_with_header.withColumn("header", names)


def header_starts_with(names: Sequence[str]) -> Column:
    """Check whether ``header`` starts with exactly these column names."""
    return F.slice("header", 1, len(names)).eqNullSafe(lit(list(names)))


def header_contains_all(names: Sequence[str]) -> Column:
    """Check whether ``header`` contains all these column names, in any order."""
    return array_size(array_except(lit(list(names)), "header")).eqNullSafe(0)


def position_in_header(name: Column) -> Column:
    """Return the 0-based index of the first occurrence of ``name`` in ``header``, or -1 if absent."""
    return array_position("header", name).cast("int") - 1


def explode_records(files: DataFrame, is_readable: Column | None = None) -> DataFrame:
    """Explode ``body`` into one row per ``record``, with its ``fields`` still quoted.

    ``record_no`` is 0 for the header. A file that is empty or fails ``is_readable`` produces a single row
    with ``record_no`` 0 and a null record.
    """
    records = split_records(col("body"))
    records = records if is_readable is None else when(is_readable, records)
    return (
        files.select("*", posexplode_outer(records).alias("record_no", "record"))
        .drop("body")
        .withColumns(
            {
                "record_no": coalesce("record_no", lit(0)).cast("long"),
                "fields": split_fields(col("record")),
            }
        )
    )


def select_typed(
    records: DataFrame,
    kept: Sequence[str],
    schema: StructType,
    positions: Sequence[Column],
) -> DataFrame:
    """Select the ``kept`` columns and parse the ``schema`` columns from ``fields`` at 0-based ``positions``."""
    text_cols = [
        unquote(get("fields", position)).alias(f"text_{i}")
        for i, position in enumerate(positions)
    ]
    typed_cols = [
        parse_value(col(f"text_{i}"), field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    ]
    return records.select(*kept, *text_cols).select(*kept, *typed_cols)


def scan_by_position(
    files: DataFrame, schema: StructType = LANDING_SCHEMA
) -> DataFrame:
    """Parse the leading fields of all CSV files as ``schema``, including file metadata and rejections."""
    return scan_with_rejections(
        files, schema, kept=("upload_id", "object_key", "uploaded_at")
    )


def scan_with_rejections(
    files: DataFrame,
    schema: StructType,
    kept: Sequence[str],
    required: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per CSV record, with its file's ``kept`` columns and the ``schema`` columns.

    Headers must start with the schema's column names or, if ``required`` is given, contain those names in any
    order and case. A non-matching file produces a single rejection row with ``reason`` set to ``header`` and its
    header in ``refused_header``. The reason is ``missing`` for a file with a null body, and null for parsed records.
    """
    csv_files = with_header(
        files.filter(is_csv_key(col("object_key"))), fold_case=required is not None
    )
    if required is None:
        header_matches = header_starts_with(schema.names)
        positions = lit(list(range(len(schema))))
    else:
        header_matches = header_contains_all(required)
        positions = transform(lit(schema.names), position_in_header)
    reason = when(col("body").isNull(), "missing").when(
        col("header").isNotNull() & ~header_matches, "header"
    )
    validated_files = csv_files.withColumns(
        {
            "reason": reason,
            "refused_header": when(~header_matches, array_join("header", ",")),
            "positions": positions,
        }
    )
    is_rejected = col("reason").isNotNull()
    records = explode_records(validated_files, ~is_rejected).filter(
        is_rejected | (col("record_no") > 0)
    )
    return select_typed(
        records,
        (*kept, *REJECTION_COLUMNS),
        schema,
        [col("positions")[i] for i in range(len(schema))],
    )


def scan_by_name(
    files: DataFrame,
    schema: StructType,
    required: Sequence[str],
    kept: Sequence[str] = (),
) -> DataFrame:
    """Read ``schema`` from CSV files whose header contains all ``required`` columns, in any order and case.

    Duplicate column names resolve to the first occurrence, and missing columns are null. ``kept`` lists
    the columns of ``files`` to pass through.
    """
    positions = transform(lit(schema.names), position_in_header)
    files_with_positions = files_with_required_columns(files, required).withColumn(
        "positions", positions
    )
    records = explode_records(files_with_positions).filter(col("record_no") > 0)
    return select_typed(
        records, kept, schema, [col("positions")[i] for i in range(len(schema))]
    )


def files_with_required_columns(files: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return the CSV files that contain all ``required`` columns, with their lowercased ``header``."""
    return with_header(
        files.filter(is_csv_key(col("object_key"))), fold_case=True
    ).filter(header_contains_all(required))


def find_rejected_files(files: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return the files that :func:`scan_by_name` skips, each with its rejection ``reason``."""
    validated_files = with_header(files, fold_case=True).withColumn(
        "reason", _file_rejection_reason(header_contains_all(required))
    )
    return validated_files.filter(col("reason").isNotNull()).select(
        "upload_id", "object_key", "uploaded_at", "reason"
    )


def validate_records(files: DataFrame) -> DataFrame:
    """Validate every file and record. ``reason`` identifies the failed check and is null for valid records.

    A file-level rejection produces one row with ``record_no`` 0. Rejected rows retain their raw ``content``.
    """
    validated_files = (
        with_header(files)
        .withColumn(
            "file_fault",
            _file_rejection_reason(header_starts_with(LANDING_SCHEMA.names)),
        )
        .withColumns(
            {
                "width": size("header"),
                "whole": when(col("file_fault").isNotNull(), col("body")),
            }
        )
    )
    is_readable = col("file_fault").isNull()
    text_cols = {
        name: unquote(get("fields", i)) for i, name in enumerate(LANDING_SCHEMA.names)
    }
    reason = (
        when(~is_readable, col("file_fault"))
        .when(size("fields") != col("width"), "field_count")
        .when((col("make") == "") | (col("country") == ""), "missing_key")
        .when(col("price") == "", "missing_price")
        .when(~col("price").rlike(PLAIN_NUMBER_PATTERN), "bad_price")
    )
    is_valid = col("reason").isNull()
    return (
        explode_records(validated_files, is_readable)
        .filter(~is_readable | (col("record_no") > 0))
        .withColumns(text_cols)
        .withColumn("reason", reason)
        .select(
            "upload_id",
            "object_key",
            "uploaded_at",
            "record_no",
            "make",
            "country",
            when(is_valid, col("price").try_cast("double")).alias("price"),
            "reason",
            when(~is_valid, coalesce("whole", "record")).alias("content"),
        )
    )


def _file_rejection_reason(header_matches: Column) -> Column:
    return (
        when(~is_csv_key(col("object_key")), "not_csv")
        .when(col("header").isNull(), "empty")
        .when(~header_matches, "header")
    )
