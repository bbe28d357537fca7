SELECT
    window_start,
    domain,
    count(*) FILTER (ingest_ts <= window_start + INTERVAL 6 HOUR) AS created_pages,
    count(*) FILTER (ingest_ts > window_start + INTERVAL 6 HOUR) AS late_pages
FROM (SELECT *, date_trunc('hour', event_time) AS window_start FROM {{topic_events}})
WHERE event_time IS NOT NULL AND domain IS NOT NULL
GROUP BY window_start, domain
