WITH sent AS {{topic_events}},
appended AS (
    FROM {{feed_events}} ANTI JOIN sent USING (event_id)
    WHERE event_id IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY event_id)
),
repaired AS (
    SELECT
        *,
        event_time > TIMESTAMPTZ '2024-01-30 20:00:00Z'
            AND event_time < TIMESTAMPTZ '2024-01-31 02:00:00Z' AS recent
    FROM (
        SELECT domain, page_id, event_time, is_bot, true AS was_sent FROM sent
        UNION ALL
        SELECT domain, page_id, event_time, is_bot, false FROM appended
    )
)
SELECT
    domain,
    count(*) FILTER (NOT was_sent) AS recovered,
    count(DISTINCT page_id) FILTER (was_sent) AS pages_before,
    count(DISTINCT page_id) AS pages_after,
    count(*) FILTER (recent AND was_sent) AS created_before,
    count(*) FILTER (recent) AS created_after,
    count(*) FILTER (recent AND is_bot AND was_sent) AS bots_before,
    count(*) FILTER (recent AND is_bot) AS bots_after
FROM repaired
WHERE domain IS NOT NULL
GROUP BY domain
HAVING recovered + pages_after + created_after > 0
