SELECT
    '20' AS time_start,
    '2' AS time_end,
    coalesce(
        list({'domain': domain, 'created_by_bots': pages} ORDER BY pages DESC, domain), []
    ) AS statistics
FROM (SELECT domain, sum(is_bot::INTEGER)::BIGINT AS pages FROM {{last_six_hours}} GROUP BY domain)
UNION ALL
SELECT * FROM stats_domains WHERE time_start != '20'
