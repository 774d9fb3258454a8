"""Column expressions for normalizing keys and formatting numbers."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    get,
    lit,
    pandas_udf,
    printf,
    regexp_replace,
    replace,
    sequence,
    transform,
    trim,
    when,
)


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only spaces. Null input returns null."""
    return trim(text) == ""


def clean_key(text: Column) -> Column:
    """Normalize Unicode form (NFKC), whitespace and case. An empty result becomes null.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF: apply it to distinct keys
    rather than to raw rows.
    """

    @pandas_udf("string")
    def clean(values: pd.Series) -> pd.Series:
        single_spaced = values.str.normalize("NFKC").str.replace(
            r"[ \t\r\n]+", " ", regex=True
        )
        cleaned = single_spaced.str.strip(" ").str.upper()
        return cleaned.where(cleaned != "", None)

    return clean(text)


def number_text(value: Column) -> Column:
    """Format a double using its shortest round-trip representation, e.g. 24000.0 or 1.5E7.

    A cast is sufficient for plain notation. In scientific notation, Java before version 19 can print
    extra digits (1.9999999999999998E23 for 2.0E23), so each precision is tried to find the shortest.
    """
    candidates = transform(
        sequence(lit(0), lit(16)),
        lambda precision: printf(format_string("%%#.%sE", precision), value),
    )
    shortest = get(F.filter(candidates, lambda text: text.cast("double") == value), 0)
    normalized = regexp_replace(
        replace(shortest, lit(".E"), lit(".0E")), r"E\+?(-?)0*", "E$1"
    )
    default_text = value.cast("string")
    return coalesce(when(default_text.contains("E"), normalized), default_text)
