SELECT domain, date_trunc('hour', event_time) AS hour, count(*) AS pages
FROM {{archive}}
WHERE domain IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
