WITH creations AS (
    FROM {{topic_events}}
    QUALIFY bool_or(ingest_ts >= TIMESTAMPTZ '2024-01-29 18:30:00Z')
        OVER (PARTITION BY record_partition ORDER BY record_offset)
)
FROM {{serving_rows}}
