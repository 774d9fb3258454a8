"""DuckDB cross-checks for :mod:`forecourt.queries.averages`."""

from forecourt.queries.shared_sql import USABLE

DEDUPLICATED_SNAPSHOT = """
WITH marked AS (
    SELECT *, listing_id IS NULL OR row_number() OVER (
               PARTITION BY make, country, listing_id ORDER BY uploaded_at DESC, upload_id DESC, price
           ) = 1 AS kept
    FROM listings
    WHERE isfinite(price)
)
SELECT make, country, count(*) AS n_rows, avg(price) AS raw_avg_price,
       count(*) FILTER (kept) AS n_adverts, avg(price) FILTER (kept) AS avg_price
FROM marked
GROUP BY ALL
"""

ROBUST_SNAPSHOT = f"""
WITH {USABLE}, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY make, country ORDER BY price) AS place,
           count(*) OVER (PARTITION BY make, country) AS n
    FROM usable
)
SELECT make, country, count(*) AS n_rows, quantile_cont(price, 0.25) AS p25, median(price) AS median_price,
       quantile_cont(price, 0.75) AS p75, avg(price) FILTER (place > n // 10 AND place <= n - n // 10) AS trimmed_mean
FROM ranked
GROUP BY ALL
"""

_CLIPPING_PASSES = ", ".join(f"""left_after_{pass_number} AS (
        SELECT make, country, price, n_rows,
               n_rounds + (bool_or(removed) OVER (PARTITION BY make, country))::INTEGER AS n_rounds
        FROM (
            SELECT *, nullif(stddev_samp(price) OVER w, 0) AS deviation,
                   coalesce(abs(price - avg(price) OVER w) > 3 * deviation, false) AS removed
            FROM left_after_{pass_number - 1}
            WINDOW w AS (PARTITION BY make, country)
        )
        QUALIFY NOT removed
    )""" for pass_number in range(1, 11))

SIGMA_CLIPPED_SNAPSHOT = f"""
WITH {USABLE}, left_after_0 AS (
    SELECT make, country, price, count(*) OVER (PARTITION BY make, country) AS n_rows, 0 AS n_rounds FROM usable
), {_CLIPPING_PASSES}
SELECT make, country, n_rows, count(*) AS n_kept, n_rounds, avg(price) AS avg_price FROM left_after_10 GROUP BY ALL
"""

TRAILING_WINDOW_SNAPSHOT = f"""
WITH {USABLE}, days AS (
    SELECT unnest(generate_series(min(uploaded_at)::DATE, max(uploaded_at)::DATE, INTERVAL 1 DAY))::DATE AS window_end
    FROM listings
)
SELECT window_end, make, country, count(*) AS n_rows, avg(price) AS avg_price
FROM days JOIN usable ON uploaded_at::DATE BETWEEN window_end - 6 AND window_end
GROUP BY ALL
"""

PRICE_ROLLUP = """
WITH priced AS (
    SELECT make, country, date_trunc('month', uploaded_at)::DATE AS month_start,
           if(isfinite(price), price, NULL) AS price
    FROM listings
)
SELECT make, country, month_start, grouping(make) = 1 AS all_makes, grouping(country) = 1 AS all_countries,
       grouping(month_start) = 1 AS all_months, count(*) AS n_rows, count(price) AS n_priced,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM priced
GROUP BY CUBE (make, country, month_start)
HAVING count(*) > 0
"""
