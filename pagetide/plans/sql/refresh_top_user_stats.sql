WITH leader AS (
    SELECT
        user_id,
        last(user_name ORDER BY event_time, user_name) FILTER (user_name IS NOT NULL) AS user_name,
        count(user_id) AS number_of_pages,
        coalesce(
            list(page_title ORDER BY event_time, page_title) FILTER (page_title IS NOT NULL), []
        ) AS page_titles
    FROM {{last_six_hours}}
    GROUP BY user_id
    ORDER BY number_of_pages DESC, user_id
    LIMIT 20
)
SELECT
    '20' AS time_start,
    '2' AS time_end,
    coalesce(list(leader ORDER BY number_of_pages DESC, user_id), []) AS users
FROM leader
UNION ALL
SELECT * FROM stats_users WHERE time_start != '20'
