"""DuckDB cross-checks for :mod:`forecourt.queries.history`."""

from forecourt.queries.shared_sql import DATES, LEVELS

SNAPSHOT_BACKFILL = """
WITH missing AS (
    SELECT uploaded_at::DATE AS ingest_date FROM listings EXCEPT SELECT ingest_date FROM price_summary
)
SELECT make, country, avg(price) AS avg_price, ingest_date
FROM missing JOIN listings ON uploaded_at::DATE <= ingest_date
GROUP BY ALL
"""

REPLACED_FILE_HISTORY = """
WITH writes AS (
    SELECT upload_id, (lead(uploaded_at) OVER w)::DATE AS replaced_on
    FROM uploads
    WINDOW w AS (PARTITION BY bucket, object_key ORDER BY uploaded_at, upload_id)
), days AS (
    SELECT DISTINCT uploaded_at::DATE AS ingest_date FROM listings
)
SELECT make, country, avg(price) FILTER (isfinite(price)) AS avg_price, ingest_date, count(*) AS n_rows
FROM listings
LEFT JOIN writes USING (upload_id)
JOIN days ON uploaded_at::DATE <= ingest_date AND ingest_date < coalesce(replaced_on, DATE 'infinity')
GROUP BY ALL
"""

SUMMARY_DUPLICATE_REPAIR = """
SELECT make, country, ingest_date, count(*) AS n_rows,
       min(avg_price) FILTER (isfinite(avg_price)) AS min_price,
       max(avg_price) FILTER (isfinite(avg_price)) AS max_price,
       coalesce(max_price, max(avg_price)) AS kept_price
FROM price_summary
GROUP BY make, country, ingest_date
HAVING count(*) > 1
"""

WEEKLY_PRICE_BARS = f"""
WITH {LEVELS}
SELECT make, country, date_trunc('week', ingest_date)::DATE AS week_start,
       first(avg_price ORDER BY ingest_date) AS open_price, max(avg_price) AS high_price,
       min(avg_price) AS low_price, last(avg_price ORDER BY ingest_date) AS close_price, count(*) AS n_days
FROM levels
GROUP BY ALL
"""

PRICE_VALIDITY_INTERVALS = f"""
WITH {DATES}, {LEVELS}, islands AS (
    SELECT *, date_no - row_number() OVER (PARTITION BY make, country, avg_price ORDER BY ingest_date) AS island
    FROM levels JOIN (SELECT *, row_number() OVER (ORDER BY ingest_date) AS date_no FROM dates) USING (ingest_date)
)
SELECT make, country, min(ingest_date) AS valid_from, last(next_day ORDER BY ingest_date) AS valid_to,
       avg_price, count(*) AS n_snapshots
FROM islands
GROUP BY make, country, avg_price, island
"""

GROUP_CHURN = f"""
WITH {DATES}, histories AS (
    SELECT make, country, list(DISTINCT ingest_date) AS days
    FROM price_summary
    WHERE make IS NOT NULL AND country IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT *, list_max(list_filter(days, lambda day: day < ingest_date)) AS last_seen
    FROM histories JOIN dates ON list_contains(days, ingest_date) <> list_contains(days, prev_day)
)
SELECT ingest_date, make, country,
       CASE WHEN last_seen IS NULL THEN 'new' WHEN last_seen = prev_day THEN 'vanished' ELSE 'returned' END AS status,
       last_seen
FROM changes
"""
