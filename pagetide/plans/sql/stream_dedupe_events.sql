SELECT record_partition, record_offset, event_id, ingest_ts, event_time, domain, page_title
FROM {{topic_events}}
WHERE doc IS NOT NULL
QUALIFY event_id IS NULL OR written = min(written) OVER (PARTITION BY event_id)
