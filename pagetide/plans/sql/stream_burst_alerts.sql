SELECT
    time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
    domain,
    user_name,
    count(DISTINCT event_id) AS number_of_pages,
    min(event_time) AS first_time,
    max(event_time) AS last_time
FROM {{archive}}
WHERE event_id IS NOT NULL AND event_time IS NOT NULL AND domain IS NOT NULL
    AND user_name IS NOT NULL AND is_bot IS NOT true
GROUP BY window_start, domain, user_name
HAVING number_of_pages >= 5
