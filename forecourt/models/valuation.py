"""Vehicle price prediction from make, model, country, year and mileage.

Log price is modelled as an intercept, plus slopes for year and distance, plus one effect each for country,
make and model. Effects of rare values are shrunk towards zero, and unseen or out-of-range values contribute
nothing. The number of effects grows with the number of vehicle models, so the fitted model is a DataFrame.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    log,
    percentile_approx,
    stddev_pop,
    when,
    zeroifnull,
)

from forecourt.config import GROUP_KEYS
from forecourt.functions.prices import price_from_log
from forecourt.models.depreciation import DISTANCE_UNIT_KM, MAX_MILEAGE_KM
from forecourt.operators.joins import lookup_join
from forecourt.sinks.parquet import empty_frame
from forecourt.workspace import materialize, materialize_with_metrics

TERMS_SCHEMA = "term string, make string, model string, country string, value double"

_EFFECT_KEYS = {"country": ["country"], "make": ["make"], "model": ["make", "model"]}
_CELL_KEYS = ("make", "model", "country")
_FEATURES = ("year", "distance")
_PLAUSIBLE_YEARS = (1950, 2050)
_PRIOR_ROWS = 0.5
_TRIM_DEVIATIONS = 3


@dataclass(frozen=True)
class ValuationScore:
    """Median absolute log errors of the model and of the baseline, the group's median training price."""

    n_rows: int
    error: float | None
    baseline_error: float | None


def fit_valuation(training: DataFrame) -> DataFrame:
    """Fit the model terms to usable rows, returning an empty DataFrame if there are no rows.

    The first scan computes the statistics used to trim price outliers such as placeholders and unit errors.
    The second aggregates moments per make, model and country, which are sufficient for the rest of the fit.
    """
    spark = training.sparkSession
    df = training.select(*_CELL_KEYS, log("price").alias("y"), *_features())
    variables = ("y", *_FEATURES)
    stddev, *means = df.agg(
        stddev_pop("y"), *(zeroifnull(avg(name)) for name in variables)
    ).first()
    if stddev is None:
        return empty_frame(spark, TERMS_SCHEMA)

    column_means = dict(zip(variables, means))
    centred = df.withColumns(
        {name: zeroifnull(col(name) - mean) for name, mean in column_means.items()}
    )
    cells, slopes = _fit_slopes(
        centred.filter(F.abs("y") <= max(_TRIM_DEVIATIONS * stddev, 1.0))
    )
    residual = col("y") - sum(col(name) * slope for name, slope in slopes.items())
    effects = _fit_effects(
        cells.select(*_CELL_KEYS, "n_rows", residual.alias("residual"))
    )

    scalar_terms = {f"{name}_centre": mean for name, mean in column_means.items()}
    scalar_terms |= {f"{name}_slope": slope for name, slope in slopes.items()}
    terms = spark.createDataFrame(
        pa.table({"term": list(scalar_terms), "value": list(scalar_terms.values())})
    )
    for term, effect_df in effects.items():
        terms = terms.unionByName(
            effect_df.withColumn("term", lit(term)), allowMissingColumns=True
        )
    return terms


def save_valuation(terms: DataFrame, location: str) -> None:
    """Write a fitted model as Parquet to ``location``, which must not already exist."""
    terms.write.parquet(location)


def load_valuation(spark: SparkSession, location: str) -> DataFrame:
    """Read a saved model from ``location``."""
    return spark.read.schema(TERMS_SCHEMA).parquet(location)


def predict_prices(terms: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``predicted_price`` to ``df``. Return an empty DataFrame if the model has no terms."""
    scalar_terms = dict(
        terms.filter(~col("term").isin(*_EFFECT_KEYS)).select("term", "value").collect()
    )
    if not scalar_terms:
        return df.filter(lit(False)).withColumn(
            "predicted_price", lit(None).cast("double")
        )
    feature_contributions = (
        zeroifnull(feature - scalar_terms[f"{name}_centre"])
        * scalar_terms[f"{name}_slope"]
        for name, feature in zip(_FEATURES, _features())
    )
    scored = df.withColumn(
        "log_price", sum(feature_contributions) + scalar_terms["y_centre"]
    )
    for term, join_keys in _EFFECT_KEYS.items():
        effects = terms.filter(col("term") == term).select(*join_keys, "value")
        joined = lookup_join(scored, effects, join_keys, "left", skewed_like=df)
        scored = joined.withColumn(
            "log_price", col("log_price") + zeroifnull("value")
        ).drop("value")
    return scored.select(
        *df.columns, price_from_log(col("log_price")).alias("predicted_price")
    )


def score_valuation(predictions: DataFrame, training: DataFrame) -> ValuationScore:
    """Compare the model's error with a baseline of the median training price. All medians are approximate."""
    median = percentile_approx("price", 0.5, 1000)
    global_median = training.agg(median).first()[0]
    joined = lookup_join(
        predictions,
        training.groupBy(*GROUP_KEYS).agg(median.alias("usual")),
        GROUP_KEYS,
        "left",
    )
    estimates = (col("predicted_price"), coalesce("usual", lit(global_median)))
    errors = (
        percentile_approx(F.abs(log(estimate) - log("price")), 0.5, 1000)
        for estimate in estimates
    )
    return ValuationScore(*joined.agg(count("*"), *errors).first())


def _features() -> tuple[Column, Column]:
    year = col("model_year")
    mileage = col("mileage_km")
    return (
        when(year.between(*_PLAUSIBLE_YEARS), year.cast("double")).alias("year"),
        when(mileage.between(0, MAX_MILEAGE_KM), mileage / DISTANCE_UNIT_KM).alias(
            "distance"
        ),
    )


def _fit_slopes(df: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Fit slopes by ridge regression within cells, where make, model and country effects cancel out."""
    pairs = {f"{a}_{b}": (a, b) for a in _FEATURES for b in (*_FEATURES, "y")}
    cells = df.groupBy(*_CELL_KEYS).agg(
        count("*").alias("n_rows"),
        *(avg(name).alias(name) for name in ("y", *_FEATURES)),
        *((covar_pop(*pair) * count("*")).alias(name) for name, pair in pairs.items()),
    )
    cells, moments = materialize_with_metrics(
        cells, **{name: F.sum(name) for name in pairs}
    )
    system = np.reshape([moments[name] for name in pairs], (len(_FEATURES), -1))
    slopes = np.linalg.solve(system[:, :-1] + np.eye(len(_FEATURES)), system[:, -1])
    return cells, dict(zip(_FEATURES, slopes.tolist()))


def _fit_effects(cells: DataFrame) -> dict[str, DataFrame]:
    """Fit country effects from within-model differences, then make and model effects from the residuals."""
    n_rows = col("n_rows")
    residual = col("residual")
    model_stats = cells.groupBy("make", "model").agg(
        F.sum(n_rows).alias("model_rows"),
        (F.sum(n_rows * residual) / F.sum(n_rows)).alias("model_mean"),
    )
    effective_rows = F.sum(n_rows * (1 - n_rows / col("model_rows")))
    country_effect = F.sum(n_rows * (residual - col("model_mean"))) / (
        effective_rows + _PRIOR_ROWS
    )
    joined = lookup_join(cells, model_stats, ["make", "model"])
    countries = materialize(
        joined.groupBy("country").agg(country_effect.alias("value"))
    )

    shrunk_mean = (F.sum(n_rows * residual) / (F.sum(n_rows) + _PRIOR_ROWS)).alias(
        "value"
    )
    cells = _subtract_effect(cells, countries, "country")
    makes = cells.groupBy("make").agg(shrunk_mean)
    models = (
        _subtract_effect(cells, makes, "make")
        .dropna(subset="model")
        .groupBy("make", "model")
        .agg(shrunk_mean)
    )
    return {"country": countries, "make": makes, "model": models}


def _subtract_effect(cells: DataFrame, effects: DataFrame, join_key: str) -> DataFrame:
    joined = lookup_join(cells, effects, [join_key], "left")
    return joined.withColumn("residual", col("residual") - zeroifnull("value")).drop(
        "value"
    )
