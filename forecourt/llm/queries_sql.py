"""DuckDB reference queries for validating :mod:`forecourt.llm.queries`."""

_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

# Every five hex digits of the digest are encoded as four base32 characters.
ARCHIVED_CAPTURES_SQL = f"""
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda n: substr(
           '{_BASE32_ALPHABET}', 1 + (('0x' || substr(digest, 1 + n // 4 * 5, 5))::BIGINT >> (15 - n % 4 * 5)) % 32, 1
       )), '') AS payload_digest,
       if(page_id = response, 'response', 'revisit') AS record_type, nullif(response, page_id) AS refers_to
FROM payloads
"""
