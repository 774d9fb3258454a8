"""Column expressions for parsing RFC 4180 CSV text.

Spark's CSV source applies one schema to all files by position, and exposes neither record numbers
nor field counts. Uploads differ from file to file and validation depends on both, so they
are parsed with built-in string functions instead. All quantifiers are possessive, which keeps
matching linear in the length of the text.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substr,
    when,
)
from pyspark.sql.types import DataType, NumericType

COMMA = ","
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
PLAIN_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"

_QUOTED_PATTERN = r'(?:"[^"]*+")'


def strip_byte_order_mark(text: Column) -> Column:
    """Drop one leading byte-order mark."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def _record_pattern(separator: str) -> str:
    """Build the regex for one record. Quoting begins only at the start of a field; other quotes are literal."""
    return rf'(?:[^"\r\n]++|(?<![^{separator}\n]){_QUOTED_PATTERN}++|"|\r(?!\n))++'


def split_records(content: Column, separator: str = COMMA) -> Column:
    """Split a file into non-empty records, including the header, without their LF or CRLF line endings."""
    return regexp_extract_all(
        strip_byte_order_mark(content), lit(_record_pattern(separator)), 0
    )


def first_record(content: Column, separator: str = COMMA) -> Column:
    """Return a file's first non-empty record, or null if it has none."""
    return regexp_substr(
        strip_byte_order_mark(content), lit(_record_pattern(separator))
    )


def split_fields(record: Column, separator: str = COMMA) -> Column:
    """Split a record into fields, preserving quotes so that only the fields in use need :func:`unquote`."""
    field_pattern = rf"({_QUOTED_PATTERN}*+[^{separator}]*+)[{separator}]"
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(separator)), lit(field_pattern), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(
        split(record, "\\" + separator)
    )


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    inner = substr(field, lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Cast unquoted text to ``data_type``. Empty strings and numbers not in plain decimal notation become null."""
    is_valid = (
        text.rlike(PLAIN_NUMBER_PATTERN)
        if isinstance(data_type, NumericType)
        else text != ""
    )
    return when(is_valid, text.try_cast(data_type))
