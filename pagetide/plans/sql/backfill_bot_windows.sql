WITH creations AS {{archive}}
SELECT
    window_start,
    window_end,
    domain,
    sum(is_bot::INTEGER)::BIGINT AS created_by_bots,
    (row_number() OVER (
        PARTITION BY window_start ORDER BY created_by_bots DESC, domain
    ))::INTEGER AS list_position
FROM {{events_in_windows}}
GROUP BY window_start, window_end, domain
