"""Column expressions for the keys (paths) of uploaded objects."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    replace,
    right,
    substring_index,
    url_decode,
    when,
)


def is_csv_key(key: Column) -> Column:
    """Return whether the key ends in ``.csv`` (case-insensitive)."""
    return right(key, lit(4)).rlike(r"(?i)\.csv")


def feed_of(key: Column) -> Column:
    """Extract the feed name: the key's top-level directory, or an empty string if it has none."""
    return when(key.contains("/"), substring_index(key, "/", 1)).otherwise("")


def decode_key(encoded: Column) -> Column:
    """Decode one layer of URL form encoding without failing on malformed input.

    A percent sign outside a valid escape is preserved, and invalid UTF-8 bytes become U+FFFD. Java
    would emit one U+FFFD for an encoded surrogate where the Unicode standard recommends one per
    byte, so a surrogate's lead byte is first replaced with an invalid byte.
    """
    escaped = regexp_replace(encoded, r"%(?![0-9A-Fa-f]{2})", "%25")
    decoded = url_decode(regexp_replace(escaped, r"(?i)%ED(?=%[AB])", "%FF"))
    return when(encoded.contains("%"), decoded).otherwise(
        replace(encoded, lit("+"), lit(" "))
    )
