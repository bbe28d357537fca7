SELECT
    domain,
    count(DISTINCT page_id) AS number_of_pages,
    count(*) FILTER (recent) AS created_pages,
    count(*) FILTER (recent AND is_bot) AS created_by_bots
FROM (
    SELECT
        *,
        event_time > TIMESTAMPTZ '2024-01-30 20:00:00Z'
            AND event_time < TIMESTAMPTZ '2024-01-31 02:00:00Z' AS recent
    FROM {{feed_events}}
)
WHERE domain IS NOT NULL
GROUP BY domain
HAVING number_of_pages > 0
