"""DuckDB cross-checks for :mod:`forecourt.queries.markets`."""

from forecourt.queries.shared_sql import LEVELS, DAILY_CHANGES, USABLE

TOP_MOVERS = f"""
WITH {DAILY_CHANGES}, ratios AS (
    SELECT *, avg_price / prev_avg_price AS ratio, if(ratio > 1, 'up', 'down') AS direction FROM moves WHERE ratio <> 1
)
SELECT ingest_date, country, direction,
       (row_number() OVER (
           PARTITION BY ingest_date, country, direction ORDER BY if(ratio > 1, -ratio, ratio), make
       ))::INTEGER AS place,
       make, ratio
FROM ratios
QUALIFY place <= 5
"""

CROSS_COUNTRY_SPREAD = f"""
WITH {LEVELS}
SELECT ingest_date, make, count(*) AS n_countries,
       first(country ORDER BY avg_price, country) AS low_country, min(avg_price) AS low_price,
       first(country ORDER BY avg_price DESC, country) AS high_country, max(avg_price) AS high_price,
       high_price / low_price AS spread
FROM levels
GROUP BY ingest_date, make
HAVING count(*) >= 2
"""

COUNTRY_PRICE_INDEX = f"""
WITH {DAILY_CHANGES}, starts AS (
    SELECT country, min(ingest_date) AS first_day FROM levels GROUP BY ALL
), links AS (
    SELECT country, ingest_date, count(make) AS n_matched, coalesce(geomean(avg_price / prev_avg_price), 1) AS link
    FROM (FROM starts JOIN dates ON ingest_date >= first_day) LEFT JOIN moves USING (country, ingest_date)
    GROUP BY country, ingest_date
)
SELECT *, 100 * product(link) OVER (PARTITION BY country ORDER BY ingest_date) AS price_index FROM links
"""

LISTING_VS_MARKET = f"""
WITH {USABLE}, {LEVELS}
SELECT upload_id, listing_id, usable.make, usable.country, price, ingest_date AS market_date,
       avg_price AS market_price, price / avg_price AS ratio
FROM usable
ASOF LEFT JOIN levels
  ON usable.make = levels.make AND usable.country = levels.country AND uploaded_at::DATE > ingest_date
"""
