"""Price predicates and the percent change calculation used by every alert rule."""

import math
from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, least, lit, signum, try_divide, when

_MAX_LOG_PRICE = 709.0


def is_finite(value: Column) -> Column:
    """Return whether the value is finite. Spark orders NaN above infinity, so the bounds exclude it too."""
    return (value > -math.inf) & (value < math.inf)


def is_positive_finite(value: Column) -> Column:
    """Return whether the value is a valid price: positive and finite."""
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null so that aggregates ignore them."""
    return when(is_finite(value), value)


def varies(column: str) -> Column:
    """Return whether a group's values differ. Variance can be nonzero from rounding when partial aggregates merge."""
    return F.min(column) < F.max(column)


def clamp(value: Column, limit: float) -> Column:
    """Clamp a value to ``[-limit, limit]``, preserving nulls."""
    return signum(value) * least(F.abs(value), lit(limit))


def price_from_log(log_price: Column) -> Column:
    """Convert a log price to a price, clamping extreme estimates so that the result is positive and finite."""
    return exp(clamp(log_price, _MAX_LOG_PRICE))


def unrounded_percent_change(new: Column, old: Column) -> Column:
    """Return the percent change with a signed denominator, or null for a null input or a zero baseline."""
    return try_divide(new - old, old) * 100


def percent_change(new: Column, old: Column) -> Column:
    """Return the percent change as reported: rounded to two decimals, with ties away from zero."""
    return F.round(unrounded_percent_change(new, old), 2)


def alert_cutoff(threshold_pct: float) -> float:
    """Return the smallest unrounded change that rounds to at least ``threshold_pct``, e.g. 9.995 for 10."""
    step = Decimal("0.01")
    return float(
        (Decimal(str(threshold_pct)) / step).to_integral_value(ROUND_CEILING) * step
        - step / 2
    )


def is_significant_change(new: Column, old: Column, threshold_pct: float) -> Column:
    """Return whether the rounded change reaches the threshold in either direction. NaN is never significant.

    Comparing with :func:`alert_cutoff` is equivalent to rounding first, and avoids
    decimal arithmetic on the many rows that do not trigger an alert.
    """
    return F.abs(unrounded_percent_change(new, old)).between(
        alert_cutoff(threshold_pct), math.inf
    )
