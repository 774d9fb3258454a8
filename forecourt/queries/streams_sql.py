"""DuckDB reference queries for :mod:`forecourt.queries.streams`, computing each job's final result in one batch."""

from forecourt.queries.shared_sql import (
    CSV_LANDING,
    DECODED_EVENTS,
    FEED,
    LEVELS,
    USABLE,
)

STREAM_SNAPSHOT_REFRESH = f"""
WITH {CSV_LANDING}, arrived AS (
    SELECT *, CASE WHEN uploaded_at::DATE <= DATE '2024-01-31' THEN DATE '2024-01-31'
                   WHEN uploaded_at::DATE <= DATE '2024-02-29' THEN DATE '2024-02-29'
                   ELSE DATE '2024-03-31' END AS wave
    FROM landing
)
SELECT make, country, avg(price) AS avg_price, ingest_date
FROM arrived JOIN (SELECT DISTINCT wave AS ingest_date FROM arrived) ON wave <= ingest_date
GROUP BY ALL
"""

STREAM_UPLOAD_ADMISSION = f"""
WITH {DECODED_EVENTS}
SELECT event_id, min(received_at) AS first_received_at, count(*) AS n_deliveries,
       first(decision ORDER BY received_at) AS decision
FROM decisions
GROUP BY event_id
"""

STREAM_DAILY_PRICES = f"""
WITH {USABLE}
SELECT listed_at::DATE AS price_date, make, country, count(*) AS n_rows,
       count(*) FILTER (uploaded_at > listed_at + INTERVAL 24 HOURS) AS n_late, avg(price) AS avg_price
FROM usable
WHERE listed_at IS NOT NULL
GROUP BY ALL
"""

STREAM_UPLOAD_BURSTS = f"""
WITH writes AS (
    SELECT *, {FEED} AS feed FROM uploads WHERE lower(object_key) LIKE '%.csv'
), gaps AS (
    SELECT *, uploaded_at > lag(uploaded_at) OVER w + INTERVAL 300 SECONDS AS after_gap
    FROM writes
    WINDOW w AS (PARTITION BY bucket, feed ORDER BY uploaded_at)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY bucket, feed ORDER BY uploaded_at) AS burst FROM gaps
)
SELECT bucket, feed, min(uploaded_at) AS first_at, max(uploaded_at) AS last_at, count(*) AS n_files,
       sum(size_bytes)::BIGINT AS total_bytes
FROM numbered
GROUP BY bucket, feed, burst
"""

STREAM_LAST_KNOWN_CHANGE = f"""
WITH {LEVELS}, newest_first AS (
    SELECT make, country, list(ingest_date ORDER BY ingest_date DESC) AS days,
           list(avg_price ORDER BY ingest_date DESC) AS prices
    FROM levels
    GROUP BY ALL
)
SELECT make, country, days[1] AS last_date, prices[1] AS avg_price, days[2] AS prev_date,
       prices[2] AS prev_avg_price, prices[1] / prices[2] AS ratio
FROM newest_first
"""

STREAM_UPLOAD_SCREEN = f"""
WITH {USABLE}, {LEVELS}
SELECT upload_id, count(*) AS n_matched, count(*) FILTER (price > 4 * avg_price) AS n_high,
       count(*) FILTER (4 * price < avg_price) AS n_low, n_matched >= 5 AND n_high + n_low > n_matched / 2 AS suspect
FROM usable JOIN levels USING (make, country)
WHERE ingest_date = (SELECT max(ingest_date) FROM price_summary)
GROUP BY upload_id
"""

STREAM_REPLACED_FILES = """
WITH overtaken AS (
    SELECT upload_id
    FROM uploads SEMI JOIN listings USING (upload_id)
    QUALIFY row_number() OVER (PARTITION BY bucket, object_key ORDER BY uploaded_at DESC, upload_id DESC) > 1
)
SELECT make, country, count(*) AS n_rows, avg(price) FILTER (isfinite(price)) AS avg_price
FROM listings ANTI JOIN overtaken USING (upload_id)
GROUP BY ALL
"""

STREAM_NOTIFICATION_MATCH = f"""
WITH {DECODED_EVENTS}
SELECT upload_id, uploaded_at, event_id, received_at
FROM uploads
LEFT JOIN decoded ON decoded.bucket = uploads.bucket AND decoded.object_key = uploads.object_key
                 AND received_at BETWEEN uploaded_at AND uploaded_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY received_at, event_id) = 1
"""
