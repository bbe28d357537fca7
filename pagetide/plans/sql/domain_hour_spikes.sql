WITH by_user AS (
    SELECT domain, date_trunc('hour', event_time) AS window_start, user_id, count(*) AS pages
    FROM {{archive}}
    WHERE event_time IS NOT NULL AND domain IS NOT NULL
    GROUP BY ALL
)
SELECT
    domain,
    window_start,
    sum(pages)::BIGINT AS created_pages,
    (sum(sum(pages)) OVER (
        PARTITION BY domain ORDER BY window_start RANGE INTERVAL 24 HOUR PRECEDING
    ) - sum(pages))::BIGINT AS previous_pages,
    first(user_id ORDER BY pages DESC, user_id) FILTER (user_id IS NOT NULL) AS top_user_id
FROM by_user
GROUP BY domain, window_start
QUALIFY created_pages >= 5
    AND 6 * created_pages >= previous_pages
    AND window_start >= min(window_start) OVER () + INTERVAL 24 HOUR
