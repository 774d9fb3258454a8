"""Multiplicative make and country price effects, fitted by alternating least squares on log prices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    exp,
    lit,
    log,
    struct,
)

from forecourt.config import GROUP_KEYS
from forecourt.operators.joins import lookup_join
from forecourt.operators.snapshots import usable_rows
from forecourt.workspace import materialize

MAX_DENSE_COUNTRIES = 512


def fit_effects(
    listings: DataFrame,
    sweeps: int = 20,
    max_dense_countries: int = MAX_DENSE_COUNTRIES,
) -> DataFrame:
    """Return one ``factor`` per make and per country, with its ``kind``, ``name`` and ``n_rows``.

    Country effects are initialised to zero. Each sweep refits the makes with the countries held fixed,
    then the reverse. The listings are scanned once; sweeps run on aggregates per make and country.
    """
    aggregates = count("*").alias("n_rows"), F.sum(log("price")).alias("log_sum")
    cells = materialize(usable_rows(listings).groupBy(*GROUP_KEYS).agg(*aggregates))
    countries = cells.groupBy("country").agg(
        F.sum("n_rows").alias("n_rows"), lit(0.0).alias("effect")
    )
    collected_countries = (
        countries.orderBy("country").limit(max_dense_countries + 1).toArrow()
    )
    if collected_countries.num_rows <= max_dense_countries:
        countries = _sweep_in_one_pass(cells, collected_countries, sweeps - 1)
    else:
        for _ in range(sweeps - 1):
            countries = _refit_effects(
                cells, "country", given=_refit_effects(cells, "make", given=countries)
            )
    makes = materialize(_refit_effects(cells, "make", given=countries))
    countries = _refit_effects(cells, "country", given=makes)
    make_factors, country_factors = (
        df.select(
            lit(kind).alias("kind"),
            col(kind).alias("name"),
            "n_rows",
            exp("effect").alias("factor"),
        )
        for kind, df in (("make", makes), ("country", countries))
    )
    return make_factors.unionByName(country_factors)


def _refit_effects(cells: DataFrame, key: str, given: DataFrame) -> DataFrame:
    (join_key,) = set(GROUP_KEYS) - {key}
    residual_sum = F.sum(col("log_sum") - col("n_rows") * col("effect"))
    return (
        lookup_join(cells, given.select(join_key, "effect"), [join_key])
        .groupBy(key)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (residual_sum / F.sum("n_rows")).alias("effect"),
        )
    )


def _sweep_in_one_pass(cells: DataFrame, countries: pa.Table, sweeps: int) -> DataFrame:
    """Compute the country effects after ``sweeps`` sweeps, assuming the number of countries is small.

    A sweep maps the country effects ``b`` to ``(r + G b) / n``, where ``n`` is each country's row
    count, ``r`` is the sum of its residuals from the make means, and ``G`` is the Gram matrix of the
    per-make row counts. Aggregating ``G`` and ``r`` is the only distributed work; sweeps run on the driver.
    """
    spark = cells.sparkSession
    n_countries = countries.num_rows

    def accumulate_system(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_countries, n_countries + 1))
        for batch in batches:
            make = np.repeat(
                np.arange(batch.num_rows), batch["cells"].value_lengths().to_numpy()
            )
            country, n_rows, log_sum = (
                field.to_numpy() for field in batch["cells"].flatten().flatten()
            )
            counts = np.zeros((batch.num_rows, n_countries))
            counts[make, country] = n_rows
            weights = counts / counts.sum(axis=1, keepdims=True)
            sums[:, :n_countries] += weights.T @ counts
            sums[:, n_countries] += np.bincount(
                country, log_sum, n_countries
            ) - weights.T @ np.bincount(make, log_sum)
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"place": nonzero_indices, "value": sums.flat[nonzero_indices]}
        )

    lookup = spark.createDataFrame(
        pa.table(
            {"country": countries["country"], "country_no": np.arange(n_countries)}
        )
    )
    entries = (
        cells.join(broadcast(lookup), "country")
        .groupBy("make")
        .agg(collect_list(struct("country_no", "n_rows", "log_sum")).alias("cells"))
        .mapInArrow(accumulate_system, "place bigint, value double")
        .groupBy("place")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    system = np.zeros((n_countries, n_countries + 1))
    system.flat[entries["place"].to_numpy()] = entries["value"].to_numpy()
    effects = np.zeros(n_countries)
    for _ in range(sweeps):
        effects = system @ np.append(effects, 1) / countries["n_rows"].to_numpy()
    return spark.createDataFrame(
        pa.table({"country": countries["country"], "effect": effects})
    )
