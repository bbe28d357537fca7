SELECT
    window_start,
    count(*) AS records,
    count(*) FILTER (exact) AS on_the_hour,
    count(*) FILTER (NOT exact AND waited <= INTERVAL 1 HOUR) AS on_time,
    count(*) FILTER (NOT exact AND waited > INTERVAL 1 HOUR AND waited <= INTERVAL 6 HOUR) AS revised,
    count(*) FILTER (NOT exact AND waited > INTERVAL 6 HOUR) AS missed
FROM (
    SELECT DISTINCT
        record_id,
        date_trunc('hour', event_time) AS window_start,
        event_time = window_start AS exact,
        ingest_ts - window_start AS waited
    FROM {{archive}}
    WHERE event_time IS NOT NULL
)
GROUP BY window_start
