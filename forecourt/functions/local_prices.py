"""Parsing of locale-specific price formats: ``12,500``, ``1.234,56``, ``18 900``, ``$9999``, ``15k``."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, when

_CURRENCY_PATTERN = r"(?:\p{Sc}|[A-Z]{3})"
_PRICE_AFFIX_PATTERN = (
    rf"\A\h*+{_CURRENCY_PATTERN}?\h*+|(?:[.,]-)?\h*+{_CURRENCY_PATTERN}?\h*+\z"
)
_DOT_THOUSANDS_PATTERN = r"\A-?[1-9]\d{0,2}(?:\.\d{3})++\z"
_DECIMAL_POINT_PATTERN = (
    r"\A-?(?:[1-9]\d{0,2}(?:[,'’\h]\d{3})++|\d++)(?:\.\d++)?[kK]?\z"
)
_DECIMAL_COMMA_PATTERN = r"\A-?(?:[1-9]\d{0,2}(?:[.'’\h]\d{3})++|\d++)(?:,\d++)?[kK]?\z"


def parse_local_price(text: Column) -> Column:
    """Parse ``text`` as a price, returning null if it is invalid. Currency symbols are stripped without conversion.

    A single separator before exactly three digits is a thousands separator, since no price has three decimals.
    """
    amount = regexp_replace(text, _PRICE_AFFIX_PATTERN, "")
    point_is_decimal = amount.rlike(_DECIMAL_POINT_PATTERN) & ~amount.rlike(
        _DOT_THOUSANDS_PATTERN
    )
    point_amount = regexp_replace(amount, r"[^-\d.]", "")
    comma_amount = translate(regexp_replace(amount, r"[^-\d,]", ""), ",", ".")
    normalized = when(point_is_decimal, point_amount).when(
        amount.rlike(_DECIMAL_COMMA_PATTERN), comma_amount
    )
    parsed_price = normalized.try_cast("double") * when(
        amount.rlike(r"[kK]\z"), 1000
    ).otherwise(1)
    return when(text.rlike(r"\A\d++\z"), text.try_cast("double")).otherwise(
        parsed_price
    )
