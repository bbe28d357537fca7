WITH creations AS {{topic_events}}
SELECT
    window_start,
    (row_number() OVER (
        PARTITION BY window_start ORDER BY count(*) DESC, user_id
    ))::INTEGER AS list_position,
    user_id,
    last(user_name ORDER BY event_time, user_name) FILTER (user_name IS NOT NULL) AS user_name,
    count(*) AS number_of_pages
FROM {{events_in_windows}}
WHERE user_id IS NOT NULL
GROUP BY window_start, user_id
QUALIFY list_position <= 20
