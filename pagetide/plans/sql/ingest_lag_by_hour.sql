WITH lags AS (
    SELECT DISTINCT
        record_id,
        date_trunc('hour', ingest_ts) AS ingest_hour,
        floor((epoch_us(ingest_ts) - epoch_us(event_time)) / 1000)::BIGINT AS ms
    FROM {{archive}}
    WHERE event_time IS NOT NULL
)
SELECT
    ingest_hour,
    count(*) AS records,
    count(*) FILTER (ms < 0) AS early,
    list(ms ORDER BY ms)[ceil(50 * records / 100)::BIGINT] AS p50_ms,
    list(ms ORDER BY ms)[ceil(95 * records / 100)::BIGINT] AS p95_ms,
    list(ms ORDER BY ms)[ceil(99 * records / 100)::BIGINT] AS p99_ms,
    max(ms) AS max_ms
FROM lags
GROUP BY ingest_hour
