WITH measured AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
),
judged AS (
    SELECT *, payload_bytes >= 1000 AND row_number() OVER copies > 1 AS is_revisit,
        first(page_id) OVER copies AS original
    FROM measured
    WINDOW copies AS (PARTITION BY payload_digest ORDER BY page_id DESC NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest, IF(is_revisit, 'revisit', 'response') AS record_type,
    IF(is_revisit, original, NULL) AS refers_to
FROM judged
