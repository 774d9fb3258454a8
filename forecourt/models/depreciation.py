"""Per-make model of vehicle depreciation by age and mileage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    exp,
    log,
    try_divide,
    var_pop,
)

from forecourt.functions.prices import is_finite, varies

MIN_PRICE = 100
MIN_YEAR = 1990
MAX_MILEAGE_KM = 1_000_000
DISTANCE_UNIT_KM = 10_000

_MAX_SQUARED_CORRELATION = 0.99


def fit_depreciation(
    listings: DataFrame, current_year: int, min_rows: int = 30
) -> DataFrame:
    """Fit ``price = new_price * year_factor ** age * distance_factor ** (km / 10,000)`` per make.

    Uses ordinary least squares on log price, solved from centred moments computed in a single
    aggregation. Makes whose age and distance are nearly collinear, or where either is constant, are omitted.
    """
    training_data = listings.filter(
        col("make").isNotNull()
        & is_finite(col("price"))
        & (col("price") >= MIN_PRICE)
        & col("model_year").between(MIN_YEAR, current_year)
        & col("mileage_km").between(0, MAX_MILEAGE_KM)
    ).select(
        "make",
        log("price").alias("log_price"),
        (current_year - col("model_year")).alias("age"),
        (col("mileage_km") / DISTANCE_UNIT_KM).alias("distance"),
    )
    age_slope = _slope("age", beside="distance")
    distance_slope = _slope("distance", beside="age")
    intercept = (
        avg("log_price") - age_slope * avg("age") - distance_slope * avg("distance")
    )
    squared_correlation = try_divide(
        covar_pop("age", "distance") ** 2, var_pop("age") * var_pop("distance")
    )
    is_identifiable = (
        varies("age")
        & varies("distance")
        & (squared_correlation < _MAX_SQUARED_CORRELATION)
    )
    return (
        training_data.groupBy("make")
        .agg(
            count("*").alias("n_rows"),
            exp(intercept).alias("new_price"),
            exp(age_slope).alias("year_factor"),
            exp(distance_slope).alias("distance_factor"),
            is_identifiable.alias("separable"),
        )
        .filter((col("n_rows") >= min_rows) & col("separable"))
        .drop("separable")
    )


def _slope(feature: str, beside: str) -> Column:
    """Return an aggregate for the OLS coefficient of ``feature``, controlling for ``beside``, using Cramer's rule."""
    covariance = covar_pop(*sorted((feature, beside)))
    numerator = (
        covar_pop(feature, "log_price") * var_pop(beside)
        - covar_pop(beside, "log_price") * covariance
    )
    return try_divide(numerator, var_pop(feature) * var_pop(beside) - covariance**2)
