WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), compared AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload) AS original FROM payloads
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha256(payload) AS payload_digest,
    CASE WHEN payload_bytes >= 100 AND page_id > original THEN 'revisit' ELSE 'response' END
        AS record_type,
    CASE WHEN record_type = 'revisit' THEN original END AS refers_to
FROM compared
