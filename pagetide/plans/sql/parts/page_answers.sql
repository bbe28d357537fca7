SELECT
    request_id,
    CASE WHEN number IS NULL THEN 422 WHEN id IS NULL THEN 404 ELSE 200 END AS status,
    id, url, title, namespace
FROM {{lookups}} LEFT JOIN {{answering_pages}} ON id = number
WHERE endpoint = 'page'
