WITH known AS (
    SELECT domain, id, bool_or(is_stored) AS is_stored, min(ingest_ts) AS first_seen
    FROM (
        SELECT domain, page_id AS id, false AS is_stored, ingest_ts FROM {{topic_events}}
        UNION ALL
        SELECT domain, id, true, NULL FROM stored_pages
    )
    WHERE domain IS NOT NULL AND id IS NOT NULL
    GROUP BY domain, id
)
SELECT
    domain,
    count(*) AS number_of_pages,
    count(*) FILTER (NOT is_stored) AS added_pages,
    NOT bool_or(is_stored) AS is_new,
    min(first_seen) FILTER (NOT is_stored) AS first_added
FROM known
GROUP BY domain
