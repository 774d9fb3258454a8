"""Average price forecasts per group, with prediction intervals calibrated by backtesting.

A cumulative average behaves like a random walk, so the forecast is the last observed level, with drift
added only when most recent changes have the same sign. The interval half-width is the series' typical
absolute change times a per-horizon multiplier. A rolling-origin backtest within the training data
selects the trend rule, and the quantiles of its scaled errors provide the multipliers.
"""

import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_add,
    datediff,
    exp,
    explode,
    lag,
    lit,
    log,
    min_by,
    percentile_approx,
    posexplode,
    sequence,
    signum,
    when,
    zeroifnull,
)

from forecourt.config import GROUP_KEYS
from forecourt.functions.prices import clamp, price_from_log
from forecourt.operators.series import series_window, price_levels
from forecourt.workspace import materialize

_CALIBRATION_ORIGINS = 2
_SCALE_DAYS = 45

# Candidate rules as (lookback days, sign agreement threshold). The first is a no-trend baseline.
_TREND_RULES = (
    (7, 1.0),
    *((n_days, agreement) for n_days in (7, 14, 28) for agreement in (0.5, 0.75)),
)

# In log price units. Steps are clamped to the caps, and the prior adds one pseudo-observation per series.
_STEP_CAP = 0.1
_TREND_STEP_CAP = 0.01
_PRIOR_STEP = 0.01


@dataclass(frozen=True)
class ForecastScore:
    """Mean absolute log errors of the forecast and the naive last-value baseline, plus interval coverage."""

    n_scored: int
    error: float | None
    last_level_error: float | None
    coverage: float | None


def forecast_prices(
    summary: DataFrame,
    last_training_day: date,
    horizon_days: int = 7,
    coverage: float = 0.8,
) -> DataFrame:
    """Return ``forecast_price``, its prediction interval and ``last_price`` per series and forecast date."""
    origins = [
        last_training_day - timedelta(horizon_days * offset)
        for offset in range(_CALIBRATION_ORIGINS + 1)
    ]
    fits = materialize(
        _fit(
            summary.filter(col("ingest_date") <= last_training_day),
            origins,
            horizon_days,
        )
    )
    fits = fits.withColumn("drift", col("drifts")[_select_trend_rule(fits)])
    multipliers = _calibrate(fits, horizon_days, coverage)
    margin = col("scale") * lit(multipliers)[col("horizon") - 1]
    return (
        fits.filter(col("origin") == last_training_day)
        .withColumn("horizon", explode(sequence(lit(1), lit(horizon_days))))
        .select(
            *GROUP_KEYS,
            date_add("origin", "horizon").alias("forecast_date"),
            price_from_log(_expected_log_price()).alias("forecast_price"),
            price_from_log(_expected_log_price() - margin).alias("low_price"),
            price_from_log(_expected_log_price() + margin).alias("high_price"),
            exp("last_log").alias("last_price"),
        )
    )


def score_forecast(forecast: DataFrame, summary: DataFrame) -> ForecastScore:
    """Evaluate a forecast on the dates that have actuals in ``summary``."""
    actual = col("avg_price")
    actuals = price_levels(summary).withColumnRenamed("ingest_date", "forecast_date")
    joined = forecast.join(actuals, [*GROUP_KEYS, "forecast_date"])
    errors = (
        avg(F.abs(log(prediction) - log(actual)))
        for prediction in ("forecast_price", "last_price")
    )
    in_interval = actual.between(col("low_price"), col("high_price"))
    return ForecastScore(
        *joined.agg(count("*"), *errors, avg(in_interval.cast("int"))).first()
    )


def _fit(training: DataFrame, origins: list[date], horizon_days: int) -> DataFrame:
    """Estimate level, drifts and scale per series as of each origin, with the later actuals as ``outcomes``."""
    age, log_price = col("age"), col("log_price")
    abs_step = when(
        age.between(0, _SCALE_DAYS - 1), F.abs(clamp(col("step"), _STEP_CAP))
    )
    actuals = (
        F.max(when(age == -horizon, log_price))
        for horizon in range(1, horizon_days + 1)
    )
    return (
        price_levels(training)
        .withColumn("log_price", log("avg_price"))
        .withColumn("step", log_price - lag(log_price).over(series_window()))
        .withColumn("origin", explode(lit(origins)))
        .withColumn("age", datediff("origin", "ingest_date"))
        .groupBy(*GROUP_KEYS, "origin")
        .agg(
            min_by(log_price, when(age >= 0, age)).alias("last_log"),
            array(*(_drift(*rule) for rule in _TREND_RULES)).alias("drifts"),
            ((zeroifnull(F.sum(abs_step)) + _PRIOR_STEP) / (count(abs_step) + 1)).alias(
                "scale"
            ),
            array(*actuals).alias("outcomes"),
        )
        .filter(col("last_log").isNotNull())
    )


def _drift(lookback_days: int, agreement_threshold: float) -> Column:
    step = when(
        col("age").between(0, lookback_days - 1), clamp(col("step"), _TREND_STEP_CAP)
    )
    is_trend = (2 * count(step) > lookback_days) & (
        F.abs(avg(signum(step))) > agreement_threshold
    )
    return when(is_trend, avg(step)).otherwise(0)


def _get_backtest_outcomes(fits: DataFrame) -> DataFrame:
    """Return one row per backtest forecast whose ``outcome`` is in the training data."""
    actuals = fits.select(
        "*", posexplode("outcomes").alias("position", "outcome")
    ).dropna(subset=["outcome"])
    return actuals.withColumn("horizon", col("position") + 1)


def _select_trend_rule(fits: DataFrame) -> int:
    """Return the index of the trend rule with the lowest backtest error."""
    backtests = _get_backtest_outcomes(fits).select(
        "*", posexplode("drifts").alias("rule", "drift")
    )
    errors = backtests.groupBy("rule").agg(
        F.round(avg(F.abs(col("outcome") - _expected_log_price())), 9).alias("error")
    )
    return min(((row.error, row.rule) for row in errors.collect()), default=(0, 0))[1]


def _calibrate(fits: DataFrame, horizon_days: int, coverage: float) -> list[float]:
    """Return the interval multiplier per horizon, assuming a random walk for horizons without actuals."""
    scaled_error = F.abs(col("outcome") - _expected_log_price()) / col("scale")
    quantiles = (
        _get_backtest_outcomes(fits)
        .groupBy("horizon")
        .agg(percentile_approx(scaled_error, coverage, 1000))
    )
    multipliers = dict(quantiles.collect())
    return [
        max(multipliers.get(horizon, 2 * math.sqrt(horizon)), 1e-6)
        for horizon in range(1, horizon_days + 1)
    ]


def _expected_log_price() -> Column:
    return col("last_log") + col("drift") * col("horizon")
