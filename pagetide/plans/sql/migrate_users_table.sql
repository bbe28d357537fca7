WITH sent AS (
    SELECT user_id, domain, page_id, user_name AS name, ingest_ts, false AS stored
    FROM {{topic_events}}
    WHERE user_id IS NOT NULL AND domain IS NOT NULL AND page_id IS NOT NULL
),
candidates AS (
    SELECT *, coalesce(
        (SELECT list(DISTINCT domain) FROM sent s WHERE s.user_id = u.id AND s.page_id = u.page_id),
        (SELECT list(DISTINCT domain) FROM stored_pages p WHERE p.id = u.page_id)
    ) AS domains
    FROM stored_users u
    WHERE page_id IS NOT NULL
)
SELECT
    user_id,
    domain,
    page_id,
    first(name ORDER BY ingest_ts DESC, name DESC) FILTER (name IS NOT NULL) AS name,
    min(ingest_ts) AS first_ingest_ts,
    bool_or(stored) AS was_stored
FROM (
    FROM sent
    UNION ALL
    SELECT id, CASE WHEN len(domains) = 1 THEN domains[1] END, page_id, name, ingest_ts, true
    FROM candidates
)
GROUP BY user_id, domain, page_id
