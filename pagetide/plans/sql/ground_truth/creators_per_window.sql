WITH creations AS {{archive}}
SELECT
    window_start,
    window_end,
    count(DISTINCT user_id) AS creators,
    count(DISTINCT user_id) FILTER (is_bot) AS bot_creators
FROM {{events_in_windows}}
WHERE user_id IS NOT NULL
GROUP BY ALL
