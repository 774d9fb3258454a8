"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown. Use at most one per ``select``.

    The optimizer pushes a filter below a projection by inlining the projected expression,
    once per reference. It cannot push a filter below the generator that produces its column.
    """
    return explode(array(value))
