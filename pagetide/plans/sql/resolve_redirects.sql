WITH RECURSIVE titles AS (
    SELECT
        domain,
        page_title AS title,
        page_is_redirect IS true AS redirects,
        regexp_extract_all(comment, '(?s)\[\[(.*?)\]\]', 1)[1] AS target
    FROM {{archive}}
    WHERE domain IS NOT NULL AND page_title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY domain, page_title ORDER BY record_id DESC) = 1
),
walks AS (
    SELECT domain, [title] AS passed, target AS reached FROM titles WHERE redirects
    UNION ALL
    SELECT walks.domain, list_append(passed, title), target
    FROM walks JOIN titles ON titles.domain = walks.domain AND title = reached
    WHERE redirects AND NOT list_contains(passed, title)
)
SELECT
    walks.domain,
    passed[1] AS page_title,
    CASE WHEN redirects THEN 'loop' WHEN NOT redirects THEN 'resolved' ELSE 'unknown' END AS status,
    CASE WHEN NOT redirects THEN title END AS final_title,
    CASE WHEN NOT redirects THEN len(passed)::INTEGER END AS hops
FROM walks LEFT JOIN titles ON titles.domain = walks.domain AND title = reached
QUALIFY len(passed) = max(len(passed)) OVER (PARTITION BY walks.domain, passed[1])
