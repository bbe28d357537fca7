SELECT
    window_start,
    hour(window_start)::VARCHAR AS time_start,
    (hour(window_start) + 1)::VARCHAR AS time_end,
    list({'domain': domain, 'created_pages': pages} ORDER BY pages DESC, domain) AS statistics
FROM (
    SELECT date_trunc('hour', event_time) AS window_start, domain, count(domain) AS pages
    FROM {{archive}}
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
GROUP BY window_start
