"""DuckDB cross-checks for :mod:`forecourt.queries.landing`."""

from forecourt.queries.shared_sql import USABLE

_TEXT_COLUMNS = ("make", "country", "model", "remarks")
_OTHER_COLUMNS = (
    "upload_id",
    "uploaded_at",
    "price",
    "listing_id",
    "model_year",
    "mileage_km",
    "listed_at",
)

LANDING_PROFILE = "\nUNION ALL\n".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
           count(DISTINCT {name}) AS n_distinct,
           (SELECT coalesce(max(n), 0) FROM (SELECT count({name}) AS n FROM listings GROUP BY {name})) AS top_count,
           {f"count(*) FILTER (trim({name}, ' ') = '')" if name in _TEXT_COLUMNS else "NULL"} AS n_blank,
           {f"max(length({name}))::INTEGER" if name in _TEXT_COLUMNS else "NULL"} AS max_length
    FROM listings
    """ for name in _TEXT_COLUMNS + _OTHER_COLUMNS)

UPLOAD_QUALITY_GATE = """
WITH faults AS (
    SELECT upload_id,
           coalesce(trim(make, ' '), '') = '' OR coalesce(trim(country, ' '), '') = '' AS bad_key,
           price IS NULL OR NOT isfinite(price) OR price <= 0 AS bad_price
    FROM listings
)
SELECT upload_id, count(*) AS n_rows, count(*) FILTER (bad_key) AS n_bad_key,
       count(*) FILTER (bad_price) AS n_bad_price, count(*) FILTER (bad_key OR bad_price) AS n_bad,
       4 * n_bad <= n_rows AS accepted
FROM faults
GROUP BY upload_id
"""

LISTING_UPSERT = """
SELECT listing_id, upload_id, listed_at, make, country, price,
       min(uploaded_at) OVER (PARTITION BY listing_id) AS first_seen
FROM listings
WHERE listing_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY listing_id
    ORDER BY listed_at DESC NULLS LAST, uploaded_at DESC, upload_id DESC, price DESC NULLS LAST,
             make DESC NULLS LAST, country DESC NULLS LAST
) = 1
"""

LISTING_PRICE_CHANGES = """
WITH sightings AS (
    SELECT listing_id, upload_id, uploaded_at, min(price) AS price
    FROM listings
    WHERE listing_id IS NOT NULL AND isfinite(price) AND price > 0
    GROUP BY ALL
), steps AS (
    SELECT *, lag(price) OVER w AS prev_price, first(price) OVER w AS first_price
    FROM sightings
    WINDOW w AS (PARTITION BY listing_id ORDER BY uploaded_at, upload_id)
)
SELECT listing_id, (row_number() OVER (PARTITION BY listing_id ORDER BY uploaded_at, upload_id))::INTEGER AS change_no,
       upload_id, uploaded_at, price, prev_price, first_price
FROM steps
WHERE price <> prev_price
"""

PRICE_OUTLIERS = f"""
WITH {USABLE}, medians AS (
    SELECT make, country, median(price) AS median_price FROM usable GROUP BY make, country HAVING count(*) >= 20
)
SELECT upload_id, listing_id, make, country, price, median_price, if(price > median_price, 'high', 'low') AS side
FROM usable JOIN medians USING (make, country)
WHERE price > 5 * median_price OR 5 * price < median_price
"""

NEAR_DUPLICATE_UPLOADS = """
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY upload_id) AS size
    FROM (SELECT DISTINCT upload_id, listing_id FROM listings WHERE listing_id IS NOT NULL)
    QUALIFY size >= 5
)
SELECT a.upload_id AS upload_a, b.upload_id AS upload_b, count(*) AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM contents a JOIN contents b ON a.listing_id = b.listing_id AND a.upload_id < b.upload_id
GROUP BY a.upload_id, b.upload_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
"""
