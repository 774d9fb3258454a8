"""DuckDB cross-checks for :mod:`forecourt.queries.exports`."""

ADHOC_SQL = """
WITH listed AS (
    SELECT country, count(*) FILTER (due) AS n_listings, count(DISTINCT make) FILTER (due) AS n_makes,
           avg(price) FILTER (due AND isfinite(price)) AS mean_price
    FROM (SELECT *, uploaded_at::DATE <= DATE '2024-03-31' AS due FROM listings)
    GROUP BY ALL
), stored AS (
    SELECT country, count(DISTINCT ingest_date) FILTER (due) AS n_snapshots,
           max(ingest_date) FILTER (due) AS last_snapshot
    FROM (SELECT *, ingest_date <= DATE '2024-03-31' AS due FROM price_summary)
    GROUP BY ALL
)
SELECT coalesce(listed.country, stored.country) AS country, coalesce(n_listings, 0) AS n_listings,
       coalesce(n_makes, 0) AS n_makes, mean_price, coalesce(n_snapshots, 0) AS n_snapshots, last_snapshot
FROM listed FULL JOIN stored ON listed.country IS NOT DISTINCT FROM stored.country
"""

QUERY_RESULT_EXPORT = (
    "SELECT upload_id, uploaded_at, make, country, price, remarks FROM listings"
)
