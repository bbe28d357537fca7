WITH creations AS {{topic_events}}
SELECT
    window_start,
    window_end,
    domain,
    sum(is_bot::INTEGER)::BIGINT AS created_by_bots,
    count(*) AS records
FROM {{events_in_windows}}
GROUP BY window_start, window_end, domain
