SELECT
    record_partition,
    lag(record_offset) OVER in_order + 1 AS first_missing,
    record_offset - 1 AS last_missing,
    record_offset - lag(record_offset) OVER in_order - 1 AS missing,
    lag(ingest_ts) OVER in_order AS before_ts,
    ingest_ts AS after_ts
FROM topic_records
WINDOW in_order AS (PARTITION BY record_partition ORDER BY record_offset)
QUALIFY missing > 0
