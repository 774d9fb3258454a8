"""DuckDB reference queries for :mod:`forecourt.queries.runs`."""

from forecourt.queries.changes_sql import (
    ALERT_DIGEST,
    AVG_PRICE_BY_GROUP,
    DAILY_SNAPSHOT,
)
from forecourt.queries.shared_sql import (
    CSV_LANDING,
    DECODED_EVENTS,
    IS_ALERT,
    PREVIOUS_SNAPSHOT,
    SNAPSHOT_PAIRS,
    rounded_change,
)

PRICE_SNAPSHOT_RUN = f"""
WITH {CSV_LANDING}, {PREVIOUS_SNAPSHOT}, latest AS (
    SELECT make, country, avg(price) AS avg_price FROM landing GROUP BY ALL
)
SELECT *, {rounded_change()} AS pct_change, coalesce({IS_ALERT}, false) AS alerted
FROM latest FULL JOIN previous USING (make, country)
WHERE EXISTS (FROM previous)
"""

FIRST_RUN_BOOTSTRAP = DAILY_SNAPSHOT

SUMMARY_CTAS = DAILY_SNAPSHOT

SAME_DAY_RERUN = f"""
WITH {PREVIOUS_SNAPSHOT}
SELECT *, {rounded_change()} AS pct_change
FROM ({AVG_PRICE_BY_GROUP}) JOIN previous USING (make, country)
WHERE {IS_ALERT}
"""

UPLOAD_TRIGGERED_REFRESH = f"""
WITH {DECODED_EVENTS}, runs AS (
    SELECT received_at::DATE AS ingest_date, max(received_at) AS cutoff
    FROM decisions
    WHERE decision <> 'skip'
    GROUP BY ALL
)
SELECT make, country, avg(price) AS avg_price, ingest_date
FROM runs JOIN listings ON uploaded_at <= cutoff
GROUP BY ALL
"""

SNAPSHOT_APPEND = f"""
SELECT make, country, avg_price, ingest_date FROM price_summary
UNION ALL
SELECT *, DATE '2024-04-01' FROM ({AVG_PRICE_BY_GROUP})
"""

SNAPSHOT_OVERWRITE = f"""
SELECT make, country, avg_price, ingest_date
FROM price_summary
WHERE ingest_date NOT IN (DATE '2024-01-18', DATE '2024-03-31')
UNION ALL
{DAILY_SNAPSHOT}
"""

PRICE_CHANGE_ALERT = ALERT_DIGEST

ALERT_OUTBOX = f"""
WITH {SNAPSHOT_PAIRS}, assessed AS (
    SELECT *, if(ingest_date >= DATE '2024-03-01', 100.0, 10.0) AS threshold FROM pairs
)
SELECT ingest_date AS run_date, 'trend' AS kind,
       '[Price Trend] ' || ingest_date || ' change ≥ ' || threshold || '% (' || count(*) || ' affected)' AS subject
FROM assessed
WHERE abs(pct_change) >= threshold AND NOT isnan(pct_change)
GROUP BY ingest_date, threshold
"""
