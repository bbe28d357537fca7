SELECT
    event_time::DATE AS event_date,
    record_partition,
    count(*) AS records,
    min(record_offset) AS first_offset,
    max(record_offset) AS last_offset,
    min(event_time) AS first_time,
    max(event_time) AS last_time
FROM {{topic_events}}
GROUP BY ALL
