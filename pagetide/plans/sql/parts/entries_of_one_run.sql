-- The list entries that one hourly run writes to the three statistics tables.
WITH creations AS {{last_six_hours}},
entries AS (
    SELECT
        'stats_created_pages' AS table_name,
        hour(event_time)::VARCHAR AS time_start,
        (hour(event_time) + 1)::VARCHAR AS time_end,
        domain,
        NULL::BIGINT AS user_id,
        count(domain) AS pages
    FROM creations GROUP BY hour(event_time), domain
    UNION ALL
    SELECT 'stats_domains', '20', '2', domain, NULL, sum(is_bot::INTEGER)::BIGINT
    FROM creations GROUP BY domain
    UNION ALL
    SELECT 'stats_users', '20', '2', NULL, user_id, count(user_id)
    FROM creations GROUP BY user_id
)
SELECT
    table_name,
    time_start,
    time_end,
    (row_number() OVER (
        PARTITION BY table_name, time_start ORDER BY pages DESC, domain, user_id
    ))::INTEGER AS list_position,
    domain,
    user_id,
    pages
FROM entries
QUALIFY table_name != 'stats_users' OR list_position <= 20
