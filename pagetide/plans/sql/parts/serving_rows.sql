-- The rows that the events in `creations` leave in the users and pages tables.
SELECT
    'users' AS table_name,
    user_id AS id,
    ingest_ts,
    NULL::VARCHAR AS domain,
    arg_max(user_name, written) AS name,
    arg_max(page_id, written) AS page_id,
    NULL::VARCHAR AS url,
    NULL::VARCHAR AS title,
    NULL::INTEGER AS namespace
FROM creations
WHERE user_id IS NOT NULL
GROUP BY user_id, ingest_ts
UNION ALL
SELECT
    'pages', page_id, NULL, domain, NULL, NULL,
    arg_max(url, written), arg_max(page_title, written), arg_max(namespace, written)
FROM creations
WHERE page_id IS NOT NULL AND domain IS NOT NULL
GROUP BY page_id, domain
