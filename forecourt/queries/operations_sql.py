"""DuckDB cross-checks for :mod:`forecourt.queries.operations`."""

from forecourt.queries.shared_sql import CSV_RECORDS, DATES, FEED, USABLE
from forecourt.queries.streams_sql import STREAM_NOTIFICATION_MATCH

SILENT_FEEDS = f"""
WITH active AS (
    SELECT DISTINCT bucket, {FEED} AS feed, uploaded_at::DATE AS day
    FROM uploads
    WHERE lower(object_key) LIKE '%.csv' AND uploaded_at < DATE '2024-04-01'
), gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY bucket, feed ORDER BY day) AS gap FROM active
)
SELECT bucket, feed, count(*) AS n_days, max(day) AS last_day, median(gap) AS usual_gap_days,
       (DATE '2024-03-31' - last_day)::INTEGER AS silent_days
FROM gaps
GROUP BY bucket, feed
HAVING n_days >= 4 AND silent_days > 3 * usual_gap_days
"""

NOTIFICATION_LATENCY = f"""
WITH delays AS (
    SELECT *, (epoch_us(received_at) - epoch_us(uploaded_at)) / 1e6 AS delay FROM ({STREAM_NOTIFICATION_MATCH})
)
SELECT uploaded_at::DATE AS upload_date, count(*) AS n_writes, count(*) FILTER (delay <= 60) AS n_prompt,
       count(*) FILTER (delay > 60) AS n_slow, count(*) - count(delay) AS n_unmatched,
       avg(delay) AS avg_delay_seconds, max(delay) AS max_delay_seconds
FROM delays
GROUP BY ALL
"""

HEADER_DRIFT = f"""
WITH {CSV_RECORDS}, layouts AS (
    SELECT {FEED} AS feed, lines[1] AS names, count(*) AS n_files,
           min(uploaded_at) AS first_at, max(uploaded_at) AS last_at
    FROM files
    WHERE is_csv AND len(lines) > 0
    GROUP BY ALL
), compared AS (
    SELECT *, first(names) OVER (PARTITION BY feed ORDER BY n_files DESC, first_at, names) AS usual FROM layouts
)
SELECT feed, array_to_string(names, ',') AS header,
       array_to_string(list_sort([name FOR name IN list_distinct(names) IF name NOT IN usual]), ',') AS added,
       array_to_string(list_sort([name FOR name IN list_distinct(usual) IF name NOT IN names]), ',') AS dropped,
       n_files, first_at, last_at
FROM compared
WHERE names <> usual
"""

FEED_CONCENTRATION = f"""
WITH {USABLE}, sourced AS (
    SELECT make, country, price, coalesce({FEED}, '') AS feed FROM usable LEFT JOIN uploads USING (upload_id)
), leaders AS (
    SELECT make, country, feed AS top_feed
    FROM sourced
    GROUP BY make, country, feed
    QUALIFY row_number() OVER (PARTITION BY make, country ORDER BY count(*) DESC, feed) = 1
)
SELECT make, country, count(*) AS n_rows, count(DISTINCT feed) AS n_feeds, top_feed,
       avg((feed = top_feed)::INTEGER) AS top_share, avg(price) AS avg_price,
       avg(price) FILTER (feed <> top_feed) AS avg_without_top
FROM sourced JOIN leaders USING (make, country)
GROUP BY make, country, top_feed
HAVING count(*) >= 20
"""

SNAPSHOT_HEALTH = f"""
WITH {DATES}
SELECT ingest_date, count(DISTINCT (make, country)) AS n_groups, count(*) - n_groups AS n_surplus_rows,
       n_groups - count(DISTINCT (make, country)) FILTER (
           make IS NOT NULL AND country IS NOT NULL AND isfinite(avg_price) AND avg_price > 0
       ) AS n_unusable_groups,
       coalesce(ingest_date - prev_day - 1, 0)::INTEGER AS days_missed
FROM price_summary JOIN dates USING (ingest_date)
GROUP BY ingest_date, prev_day
"""
