WITH creations AS (
    SELECT DISTINCT record_id, user_id, event_time, domain, is_bot
    FROM {{archive}}
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
pauses AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM creations
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (
        PARTITION BY user_id ORDER BY event_time
    ) AS session
    FROM pauses
)
SELECT
    user_id,
    min(event_time) AS session_start,
    max(event_time) AS session_end,
    count(*) AS number_of_pages,
    count(DISTINCT domain) AS domains,
    bool_or(is_bot IS true) AS by_bot
FROM numbered
GROUP BY user_id, session
