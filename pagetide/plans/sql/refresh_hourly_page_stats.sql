WITH counts AS (
    SELECT hour(event_time) AS hour, domain, count(domain) AS pages
    FROM {{last_six_hours}}
    GROUP BY ALL
),
fresh AS (
    SELECT
        hour::VARCHAR AS time_start,
        (hour + 1)::VARCHAR AS time_end,
        list({'domain': domain, 'created_pages': pages} ORDER BY pages DESC, domain) AS statistics
    FROM counts
    GROUP BY hour
)
SELECT * FROM fresh
UNION ALL
SELECT * FROM stats_created_pages ANTI JOIN fresh USING (time_start)
