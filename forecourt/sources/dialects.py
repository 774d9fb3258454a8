"""Recover uploads that the strict reader rejects or whose prices it cannot parse.

Each file's separator and column order are inferred from its content, and prices are parsed from the
locale-specific formats that feeds use. Detection uses only the file's own row, so no shuffle is needed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    coalesce,
    col,
    get,
    greatest,
    lit,
    nullif,
    octet_length,
    posexplode_outer,
    replace,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from forecourt.functions.csv_text import (
    COMMA,
    PLAIN_NUMBER_PATTERN,
    first_record,
    split_fields,
    split_records,
    unquote,
)
from forecourt.functions.evaluation import pushdown_barrier
from forecourt.functions.local_prices import parse_local_price
from forecourt.functions.object_keys import is_csv_key
from forecourt.sources.csv_files import header_starts_with

SEPARATORS = (COMMA, ";", "\t", "|")

# Lowercase header names that feeds use for the three columns.
COLUMN_ALIASES = {
    "make": ("make", "brand", "manufacturer", "marke", "marque", "marca"),
    "country": ("country", "country_code", "land", "pays", "pais"),
    "price": ("price", "asking_price", "preis", "prix", "precio"),
}

_COUNTRY_CODE_PATTERN = r"\A *+[A-Za-z]{2} *+\z"
_NAME_PATTERN = r"\p{L}.*\p{L}"
_AMOUNT_PATTERN = r"\A[^\p{L}\d]*+\d[\d.,'’\h]*+[kK]?[^\p{L}\d]*+\z"
_YEAR_PATTERN = r"\A(?:19|20)\d\d\z"


def recover_records(files: DataFrame) -> DataFrame:
    """Return one row per record of every CSV file, regardless of dialect or column order.

    Each row has ``make``, ``country`` and ``price``, the file's ``separator`` and ``has_header`` flag, and
    the raw ``price_text``. ``rescued`` flags rows whose price only this reader can parse. Columns that
    cannot be located are null, as are unparseable prices such as ``POA``.
    """
    layout_cols = ("separator", "has_header")
    records = (
        _with_layout(files.filter(is_csv_key(col("object_key"))))
        .select(
            "upload_id",
            *layout_cols,
            "is_standard",
            "positions",
            posexplode_outer("rows").alias("row_no", "fields"),
        )
        .withColumn(
            "record_no",
            col("row_no").cast("long") + when(col("has_header"), 0).otherwise(1),
        )
        .filter(col("record_no") > 0)
    )
    passes_strict_parsing = col("is_standard") & col("price_text").rlike(
        PLAIN_NUMBER_PATTERN
    )
    return (
        records.withColumns(
            {
                "make": _field_text("make"),
                "country": _field_text("country"),
                "price_text": _field_text("price"),
            }
        )
        .withColumn("price", parse_local_price(col("price_text")))
        .withColumn("rescued", col("price").isNotNull() & ~passes_strict_parsing)
        .select(
            "upload_id",
            "record_no",
            *layout_cols,
            "make",
            "country",
            "price",
            "price_text",
            "rescued",
        )
    )


def _with_layout(files: DataFrame) -> DataFrame:
    """Split each file into ``rows`` and resolve column ``positions`` by header name, or by content if headerless."""
    header_positions = (
        _position_by_name(aliases).alias(column)
        for column, aliases in COLUMN_ALIASES.items()
    )
    has_header = col("has_header")
    return (
        files.withColumn("separator", pushdown_barrier(_detect_separator()))
        .withColumn("rows", coalesce(*map(_rows_for_separator, SEPARATORS)))
        .withColumn("header", transform(get("rows", 0), unquote))
        .withColumn("named", struct(*header_positions))
        .withColumn("has_header", size(array_compact(array("named.*"))) >= 2)
        .withColumn("shares", when(~has_header, _column_match_ratios()))
        .withColumn(
            "positions",
            when(has_header, col("named")).otherwise(_positions_by_content()),
        )
        .withColumn(
            "is_standard",
            (col("separator") == COMMA) & header_starts_with(list(COLUMN_ALIASES)),
        )
    )


def _field_text(column: str) -> Column:
    return nullif(unquote(get("fields", col("positions")[column])), lit(""))


def _detect_separator() -> Column:
    """Pick the separator that splits the first record into the most fields, breaking ties by frequency in the file."""
    body = col("body")
    candidates = (
        struct(
            size(split_fields(first_record(body, separator), separator)),
            -octet_length(replace(body, lit(separator))),
            lit(-priority),
            lit(separator).alias("separator"),
        )
        for priority, separator in enumerate(SEPARATORS)
    )
    return greatest(*candidates)["separator"]


def _rows_for_separator(separator: str) -> Column:
    rows = transform(
        split_records(col("body"), separator),
        lambda record: split_fields(record, separator),
    )
    return when(col("separator") == separator, rows)


def _position_by_name(aliases: tuple[str, ...]) -> Column:
    matches = transform(
        "header", lambda name: name.rlike(rf"(?i)\A\s*(?:{'|'.join(aliases)})\s*\z")
    )
    return nullif(array_position(matches, True), lit(0)).cast("int") - 1


def _column_match_ratios() -> Column:
    """For each column position in a file, compute the fraction of non-empty values matching each pattern."""

    def ratios_at(position: Column) -> Column:
        values = F.filter(
            transform("rows", lambda row: unquote(get(row, position))),
            lambda text: text != "",
        )

        def match_ratio(pattern: str) -> Column:
            return try_divide(
                size(F.filter(values, lambda text: text.rlike(pattern))), size(values)
            )

        patterns = {
            "code": _COUNTRY_CODE_PATTERN,
            "name": _NAME_PATTERN,
            "amount": _AMOUNT_PATTERN,
            "year": _YEAR_PATTERN,
        }
        return struct(
            position.alias("position"),
            *(match_ratio(pattern).alias(kind) for kind, pattern in patterns.items()),
        )

    return transform(
        sequence(lit(0), array_max(transform("rows", lambda row: size(row))) - 1),
        ratios_at,
    )


def _positions_by_content() -> Column:
    """Infer make, country and price as the first columns of mostly names, two-letter codes and non-year amounts."""

    def first_position(predicate: Callable[[Column], Column]) -> Column:
        return get(F.filter("shares", predicate), 0)["position"]

    return struct(
        first_position(
            lambda ratios: (ratios["name"] > 0.5) & (ratios["code"] <= 0.5)
        ).alias("make"),
        first_position(lambda ratios: ratios["code"] > 0.5).alias("country"),
        first_position(
            lambda ratios: (ratios["amount"] > 0.5) & (ratios["year"] <= 0.5)
        ).alias("price"),
    )
