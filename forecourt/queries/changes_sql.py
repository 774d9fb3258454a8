"""DuckDB cross-checks for :mod:`forecourt.queries.changes`."""

from forecourt.queries.shared_sql import (
    ALERT_LINE,
    IS_ALERT,
    PREVIOUS_SNAPSHOT,
    rounded_change,
)

PRICE_MOVERS_PREVIEW = f"""
WITH means AS (
    SELECT make, country, avg(price) AS avg_price,
           avg(price) FILTER (uploaded_at::DATE <= DATE '2024-02-29') AS prev_avg_price
    FROM listings
    WHERE make IS NOT NULL AND country IS NOT NULL
    GROUP BY ALL
)
SELECT *, {rounded_change()} AS pct_change FROM means WHERE {IS_ALERT}
"""

AVG_PRICE_BY_GROUP = (
    "SELECT make, country, avg(price) AS avg_price FROM listings GROUP BY make, country"
)

DAILY_SNAPSHOT = (
    f"SELECT *, DATE '2024-03-31' AS ingest_date FROM ({AVG_PRICE_BY_GROUP})"
)

SNAPSHOT_SCAN = "SELECT make, country, avg_price FROM price_summary WHERE ingest_date = DATE '2024-02-29'"

PREVIOUS_SNAPSHOT_DATE = """
WITH days AS (
    SELECT unnest(generate_series(min(ingest_date), max(ingest_date) + 1, INTERVAL 1 DAY))::DATE AS run_date
    FROM price_summary
)
SELECT run_date,
       (SELECT max(ingest_date) FROM price_summary WHERE ingest_date < run_date) AS prev_day,
       (SELECT count(*) FROM price_summary WHERE ingest_date = run_date) AS n_rows
FROM days
"""

_LATEST = "latest AS (SELECT make, country, avg_price FROM price_summary WHERE ingest_date = DATE '2024-03-31')"

SNAPSHOT_COMPARE = f"""
WITH {_LATEST}, earlier (make, country, prev_avg_price) AS ({SNAPSHOT_SCAN})
SELECT *, {rounded_change()} AS pct_change FROM latest FULL JOIN earlier USING (make, country)
"""

PCT_CHANGE = f"""
WITH {_LATEST}, {PREVIOUS_SNAPSHOT}
SELECT *, {rounded_change()} AS pct_change
FROM latest FULL JOIN previous USING (make, country)
WHERE EXISTS (FROM previous)
"""

THRESHOLD_FILTER = f"SELECT * FROM ({PCT_CHANGE}) WHERE {IS_ALERT}"

ALERT_LINES = f"SELECT *, {ALERT_LINE} AS line FROM ({THRESHOLD_FILTER})"

ALERT_DIGEST = f"""
SELECT DATE '2024-03-31' AS run_date,
       '[Price Trend] 2024-03-31 change ≥ 10.0% (' || count(*) || ' affected)' AS subject,
       'Significant price change:' || string_agg(chr(10) || line, '' ORDER BY line) AS message
FROM ({ALERT_LINES})
HAVING count(*) > 0
"""
