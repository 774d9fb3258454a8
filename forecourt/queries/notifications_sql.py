"""DuckDB cross-checks for :mod:`forecourt.queries.notifications`."""

from forecourt.queries.shared_sql import DECODED_EVENTS

UPLOAD_EVENT_DECODE = f"WITH {DECODED_EVENTS} SELECT * FROM decoded"

CSV_UPLOAD_FILTER = f"""
WITH {DECODED_EVENTS}
SELECT event_id, received_at, bucket, object_key FROM decisions WHERE decision <> 'skip'
"""

NOTIFICATION_RECONCILE = f"""
WITH {DECODED_EVENTS}, announced AS (
    SELECT bucket, object_key, count(DISTINCT event_id) AS events FROM decoded WHERE bucket IS NOT NULL GROUP BY ALL
), written AS (
    SELECT bucket, object_key, count(*) AS writes FROM uploads GROUP BY ALL
)
SELECT bucket, object_key, coalesce(writes, 0) AS n_writes, coalesce(events, 0) AS n_events,
       CASE WHEN events IS NULL THEN 'unannounced'
            WHEN writes IS NULL THEN 'unknown_object'
            ELSE 'count_differs' END AS status
FROM written FULL JOIN announced USING (bucket, object_key)
WHERE writes IS DISTINCT FROM events
"""
