SELECT
    domain,
    page_title,
    count(DISTINCT page_id) AS creations,
    count(DISTINCT user_name) AS creators,
    min(event_time) AS first_created,
    max(event_time) AS last_created
FROM {{archive}}
WHERE domain IS NOT NULL AND page_title IS NOT NULL AND page_id IS NOT NULL
GROUP BY domain, page_title
HAVING creations > 1
