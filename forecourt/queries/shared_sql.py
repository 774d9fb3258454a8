"""DuckDB SQL fragments shared by the reference queries."""

USABLE = """usable AS (
    SELECT * FROM listings WHERE make IS NOT NULL AND country IS NOT NULL AND isfinite(price) AND price > 0
)"""

DATES = """dates AS (
    SELECT ingest_date, lag(ingest_date) OVER w AS prev_day, lead(ingest_date) OVER w AS next_day
    FROM (SELECT DISTINCT ingest_date FROM price_summary)
    WINDOW w AS (ORDER BY ingest_date)
)"""

LEVELS = """levels AS (
    SELECT make, country, ingest_date, max(avg_price) AS avg_price
    FROM price_summary
    WHERE make IS NOT NULL AND country IS NOT NULL AND isfinite(avg_price) AND avg_price > 0
    GROUP BY ALL
)"""

PREVIOUS_SNAPSHOT = """previous AS (
    SELECT make, country, avg_price AS prev_avg_price
    FROM price_summary
    WHERE ingest_date = (SELECT max(ingest_date) FROM price_summary WHERE ingest_date < DATE '2024-03-31')
)"""

FEED = "regexp_extract(object_key, '^([^/]*)/', 1)"

IS_ALERT = "abs(pct_change) >= 10 AND NOT isnan(pct_change)"


def rounded_change(new: str = "avg_price", old: str = "prev_avg_price") -> str:
    """Return SQL for the percent change, rounded from its decimal string so that 1.005 becomes 1.01."""
    raw_change = f"(({new} - {old}) / nullif({old}, 0) * 100)"
    return f"coalesce(round(try_cast({raw_change}::VARCHAR AS DECIMAL(38, 20)), 2)::VARCHAR::DOUBLE, {raw_change})"


def number_text(value: str) -> str:
    """Return SQL that formats a double for alerts, in scientific notation for nonzero magnitudes < 0.001 or >= 1e7."""
    candidates = f"list_transform(range(1, 17), lambda digits: printf('%.' || digits || 'e', {value}))"
    shortest = f"list_filter({candidates}, lambda form: form::DOUBLE = {value})[1]"
    return rf"""CASE
        WHEN isinf({value}) THEN replace({value}::VARCHAR, 'inf', 'Infinity')
        WHEN {value} = 0 OR (abs({value}) >= 0.001 AND abs({value}) < 1e7) THEN {value}::VARCHAR
        ELSE regexp_replace({shortest}, 'e\+?(-?)0*', 'E\1')
    END"""


ALERT_LINE = (
    f"make || ' | ' || country || ' | today=' || {number_text('avg_price')}"
    f" || ' | prev=' || {number_text('prev_avg_price')} || ' | Δ%=' || {number_text('pct_change')}"
)

DAILY_CHANGES = f"""{DATES}, {LEVELS}, moves AS (
    SELECT later.*, earlier.avg_price AS prev_avg_price,
           {rounded_change("later.avg_price", "earlier.avg_price")} AS pct_change
    FROM levels later
    JOIN dates USING (ingest_date)
    JOIN levels earlier
      ON earlier.make = later.make AND earlier.country = later.country AND earlier.ingest_date = prev_day
)"""

SNAPSHOT_PAIRS = f"""{DATES}, pairs AS (
    SELECT later.ingest_date, prev_day, later.make, later.country, later.avg_price,
           earlier.avg_price AS prev_avg_price,
           {rounded_change("later.avg_price", "earlier.avg_price")} AS pct_change
    FROM price_summary later
    JOIN dates USING (ingest_date)
    JOIN price_summary earlier
      ON earlier.make = later.make AND earlier.country = later.country AND earlier.ingest_date = prev_day
)"""


def plain_number(text: str) -> str:
    """Return SQL that parses a CSV field as a double, or null if it is not in plain decimal notation."""
    return rf"CASE WHEN regexp_full_match({text}, '-?[0-9]+(\.[0-9]+)?') THEN try_cast({text} AS DOUBLE) END"


CSV_RECORDS = r"""files AS (
    SELECT upload_id, object_key, uploaded_at, lower(object_key) LIKE '%.csv' AS is_csv,
           list_transform(
               regexp_extract_all(regexp_replace(body, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+'),
               lambda line: list_transform(
                   regexp_extract_all(line || ',', '((?:"[^"]*")*[^,]*),', 1),
                   lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
               )
           ) AS lines
    FROM upload_files
), records AS (
    SELECT upload_id, uploaded_at, lines[1] AS header, unnest(lines[2:]) AS fields,
           unnest(range(1, len(lines))) AS record_no
    FROM files
    WHERE is_csv
)"""

CSV_LANDING = f"""{CSV_RECORDS}, landing AS (
    SELECT upload_id, uploaded_at, nullif(fields[1], '') AS make, nullif(fields[2], '') AS country,
           {plain_number("fields[3]")} AS price
    FROM records
    WHERE header[1:3] = ['make', 'country', 'price']
)"""

# Match a percent-encoded UTF-8 character or its longest valid prefix; otherwise a single escape or literal text.
_UTF8_CONTINUATION = "(?:%[89ab][0-9a-f])"
_KEY_TOKEN_PATTERN = (
    f"(?i)%(?:c[2-9a-f]|d[0-9a-f]){_UTF8_CONTINUATION}|%(?:e0%[ab]|ed%[89])[0-9a-f]{_UTF8_CONTINUATION}?|%e[1-9abcef]{_UTF8_CONTINUATION}{{1,2}}"
    f"|%(?:f0%[9ab]|f4%8)[0-9a-f]{_UTF8_CONTINUATION}{{0,2}}|%f[1-3]{_UTF8_CONTINUATION}{{1,3}}|%[0-9a-f]{{2}}|[^%]+|%"
)

DECODED_EVENTS = f"""payloads AS (
    SELECT event_id, received_at, json_extract(if(json_valid(payload), payload, NULL), '$.Records[*]') AS records
    FROM upload_events
), event_records AS (
    SELECT event_id, received_at, unnest(range(len(records)))::INTEGER AS record_index, unnest(records) AS record
    FROM payloads
    UNION ALL
    SELECT event_id, received_at, NULL, NULL FROM payloads WHERE coalesce(len(records), 0) = 0
), named AS (
    SELECT *, json_type(record, '$.s3.bucket.name') = 'VARCHAR'
              AND json_type(record, '$.s3.object.key') = 'VARCHAR' AS ok
    FROM event_records
), decoded AS (
    SELECT event_id, received_at, record_index,
           if(ok, record ->> '$.s3.bucket.name', NULL) AS bucket,
           if(ok, coalesce(array_to_string(list_transform(
               regexp_extract_all(replace(record ->> '$.s3.object.key', '+', ' '), '{_KEY_TOKEN_PATTERN}'),
               lambda piece: if(piece = '%', piece, coalesce(try(url_decode(piece)), chr(65533)))
           ), ''), ''), NULL) AS object_key
    FROM named
), decisions AS (
    SELECT *, CASE WHEN coalesce(object_key, '') = '' THEN 'direct'
                   WHEN lower(object_key) LIKE '%.csv' THEN 'csv'
                   ELSE 'skip' END AS decision
    FROM decoded
    WHERE coalesce(record_index, 0) = 0
)"""
