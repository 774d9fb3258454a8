"""DuckDB cross-checks for :mod:`forecourt.queries.files`."""

from forecourt.queries.shared_sql import CSV_LANDING, CSV_RECORDS, plain_number

CSV_SCAN = f"WITH {CSV_LANDING} SELECT upload_id, make, country, price FROM landing"

CSV_SCHEMA_DISCOVERY = f"""
WITH {CSV_RECORDS}, headers AS (
    SELECT upload_id, list_transform(lines[1], lambda name: lower(name)) AS names FROM files WHERE is_csv
), columns AS (
    SELECT upload_id, names, unnest(list_distinct(names)) AS column_name
    FROM headers
    WHERE list_has_all(names, ['make', 'country'])
), cells AS (
    SELECT upload_id, column_name, nullif(fields[list_position(names, column_name)], '') AS cell,
           {plain_number("cell")} IS NOT NULL AS is_number
    FROM columns LEFT JOIN records USING (upload_id)
), counts AS (
    SELECT column_name, count(DISTINCT upload_id) AS n_files, count(cell) AS n_values,
           count(*) FILTER (is_number) AS n_numeric,
           bool_or(is_number AND (cell LIKE '%.%' OR length(ltrim(cell, '-')) > 18)) AS needs_double
    FROM cells
    GROUP BY ALL
)
SELECT column_name,
       CASE WHEN n_values = 0 OR 10 * n_numeric < 9 * n_values THEN 'string'
            WHEN needs_double THEN 'double'
            ELSE 'bigint' END AS data_type,
       n_files, n_values, n_numeric
FROM counts
"""

CSV_QUARANTINE = f"""
WITH {CSV_RECORDS}, verdicts AS (
    SELECT upload_id, 0::BIGINT AS record_no,
           CASE WHEN NOT is_csv THEN 'not_csv'
                WHEN len(lines) = 0 THEN 'empty'
                WHEN lines[1][1:3] <> ['make', 'country', 'price'] THEN 'header' END AS reason
    FROM files
    UNION ALL
    SELECT upload_id, record_no,
           CASE WHEN len(fields) <> len(header) THEN 'field_count'
                WHEN fields[1] = '' OR fields[2] = '' THEN 'missing_key'
                WHEN fields[3] = '' THEN 'missing_price'
                WHEN {plain_number("fields[3]")} IS NULL THEN 'bad_price' END
    FROM records
    WHERE header[1:3] = ['make', 'country', 'price']
)
SELECT * FROM verdicts WHERE reason IS NOT NULL
"""

LANDING_COMPACTION = f"""
WITH {CSV_RECORDS}, bound AS (
    SELECT *, list_transform(header, lambda name: lower(name)) AS names FROM records
)
SELECT upload_id, uploaded_at::DATE AS upload_date,
       nullif(fields[list_position(names, 'make')], '') AS make,
       nullif(fields[list_position(names, 'country')], '') AS country,
       {plain_number("fields[list_position(names, 'price')]")} AS price,
       nullif(fields[list_position(names, 'model')], '') AS model,
       {plain_number("fields[list_position(names, 'engine_l')]")} AS engine_l
FROM bound
WHERE list_has_all(names, ['make', 'country', 'price'])
"""

DUPLICATE_FILES = r"""
WITH contents AS (
    SELECT *, rtrim(replace(regexp_replace(body, '^\x{FEFF}', ''), e'\r\n', e'\n'), e'\n') AS content
    FROM upload_files
    WHERE lower(object_key) LIKE '%.csv'
)
SELECT upload_id, object_key,
       first(upload_id) OVER (PARTITION BY content ORDER BY uploaded_at, upload_id) AS original_upload_id,
       count(*) OVER (PARTITION BY content) AS n_files
FROM contents
WHERE content <> ''
QUALIFY upload_id <> original_upload_id
"""
