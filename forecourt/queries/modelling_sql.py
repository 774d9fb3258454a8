"""DuckDB cross-checks for :mod:`forecourt.queries.modelling`."""

from forecourt.queries.shared_sql import USABLE

DEPRECIATION_FIT = """
WITH vehicles AS (
    SELECT make, ln(price) AS y, 2024 - model_year AS age, mileage_km / 10000 AS distance
    FROM listings
    WHERE make IS NOT NULL AND isfinite(price) AND price >= 100
      AND model_year BETWEEN 1990 AND 2024 AND mileage_km BETWEEN 0 AND 1000000
), partialled AS (
    SELECT *, age - distance * regr_slope(age, distance) OVER w AS age_alone,
           distance - age * regr_slope(distance, age) OVER w AS distance_alone
    FROM vehicles
    WINDOW w AS (PARTITION BY make)
    QUALIFY count(*) OVER w >= 30 AND var_pop(age) OVER w > 0 AND var_pop(distance) OVER w > 0
        AND pow(corr(age, distance) OVER w, 2) < 0.99
)
SELECT make, count(*) AS n_rows,
       exp(avg(y) - regr_slope(y, age_alone) * avg(age) - regr_slope(y, distance_alone) * avg(distance)) AS new_price,
       exp(regr_slope(y, age_alone)) AS year_factor, exp(regr_slope(y, distance_alone)) AS distance_factor
FROM partialled
GROUP BY make
"""

_SWEEPS = ", ".join(f"""makes_{iteration} AS MATERIALIZED (
        SELECT make, count(*) AS n_rows, avg(ln(price) - effect) AS effect
        FROM usable JOIN countries_{iteration - 1} USING (country)
        GROUP BY make
    ), countries_{iteration} AS MATERIALIZED (
        SELECT country, count(*) AS n_rows, avg(ln(price) - effect) AS effect
        FROM usable JOIN makes_{iteration} USING (make)
        GROUP BY country
    )""" for iteration in range(1, 21))

MAKE_COUNTRY_EFFECTS = f"""
WITH {USABLE}, countries_0 AS (SELECT DISTINCT country, 0.0 AS effect FROM usable), {_SWEEPS}
SELECT 'make' AS kind, make AS name, n_rows, exp(effect) AS factor FROM makes_20
UNION ALL
SELECT 'country', country, n_rows, exp(effect) FROM countries_20
"""
