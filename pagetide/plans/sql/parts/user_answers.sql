SELECT
    request_id,
    CASE WHEN number IS NULL THEN 422 WHEN id IS NULL THEN 404 ELSE 200 END AS status,
    pages_ids
FROM {{lookups}}
LEFT JOIN (
    SELECT id, list(page_id ORDER BY ingest_ts DESC) AS pages_ids FROM stored_users GROUP BY id
) ON id = number
WHERE endpoint = 'user'
