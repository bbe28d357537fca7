WITH replayed AS (
    SELECT
        page_id AS id,
        domain,
        arg_max(url, written) AS url,
        arg_max(page_title, written) AS title,
        arg_max(namespace, written) AS namespace
    FROM {{topic_events}}
    WHERE page_id IS NOT NULL AND domain IS NOT NULL
    GROUP BY page_id, domain
),
compared AS (
    SELECT replayed.id, replayed.domain, stored.id IS NULL AS is_missing, [
        name FOR name IN [
            CASE WHEN coalesce(replayed.url, stored.url) IS DISTINCT FROM stored.url THEN 'url' END,
            CASE WHEN coalesce(replayed.title, stored.title) IS DISTINCT FROM stored.title THEN 'title' END,
            CASE WHEN coalesce(replayed.namespace, stored.namespace) IS DISTINCT FROM stored.namespace
                THEN 'namespace' END
        ] IF name IS NOT NULL
    ] AS differing
    FROM replayed LEFT JOIN stored_pages AS stored USING (id, domain)
)
SELECT
    id,
    domain,
    CASE WHEN is_missing THEN 'missing' WHEN len(differing) > 0 THEN 'stale' ELSE 'current' END AS status,
    CASE WHEN is_missing THEN [] ELSE differing END AS changed
FROM compared
