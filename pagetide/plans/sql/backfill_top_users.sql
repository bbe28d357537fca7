WITH creations AS {{archive}}
SELECT
    window_start,
    (row_number() OVER (
        PARTITION BY window_start ORDER BY count(user_id) DESC, user_id
    ))::INTEGER AS list_position,
    user_id,
    last(user_name ORDER BY event_time, user_name) FILTER (user_name IS NOT NULL) AS user_name,
    count(user_id) AS number_of_pages,
    coalesce(
        list(page_title ORDER BY event_time, page_title) FILTER (page_title IS NOT NULL), []
    ) AS page_titles
FROM {{events_in_windows}}
GROUP BY window_start, user_id
QUALIFY list_position <= 20
