SELECT
    user_id,
    arg_max(user_name, (event_time, written)) AS user_name,
    arg_max(is_bot, (event_time, written)) AS is_bot,
    arg_max(user_groups, (event_time, written)) AS user_groups,
    arg_max(edit_count, (event_time, written)) AS edit_count,
    min(event_time) AS first_time,
    max(event_time) AS last_time,
    count(*) AS number_of_pages
FROM {{topic_events}}
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY user_id
