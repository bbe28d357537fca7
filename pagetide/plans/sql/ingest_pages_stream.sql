SELECT
    id,
    arg_max(url, written) AS url,
    arg_max(title, written) AS title,
    domain,
    arg_max(namespace, written) AS namespace
FROM (
    SELECT id, url, title, domain, namespace, 0 AS written FROM stored_pages
    UNION ALL
    SELECT page_id, url, page_title, domain, namespace, written FROM {{topic_events}}
)
WHERE id IS NOT NULL AND domain IS NOT NULL
GROUP BY id, domain
