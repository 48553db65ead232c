WITH captures AS (
    SELECT
        page_id,
        strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT
    page_id,
    payload_bytes,
    -- Five hexadecimal digits make four digits of base 32.
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(digest, 1 + n // 4 * 5, 5))::BIGINT >> (15 - n % 4 * 5)) & 31)
        ]
        FOR n IN range(32)
    ], '') AS payload_digest,
    if(page_id = response_id, 'response', 'revisit') AS record_type,
    nullif(response_id, page_id) AS refers_to
FROM captures
