WITH entries AS (
    SELECT connection_id, line_id, unnest(try(line_text[4:]::JSON) -> '$[*]') AS entry
    FROM feed_lines
    WHERE starts_with(line_text, 'id:')
),
positions AS (
    SELECT
        connection_id,
        line_id,
        entry ->> 'topic' AS upstream_topic,
        try_cast(entry ->> 'partition' AS INTEGER) AS upstream_partition,
        try_cast(entry ->> 'timestamp' AS BIGINT) AS ms
    FROM entries
    WHERE json_type(entry, 'topic') = 'VARCHAR'
        AND json_type(entry, 'partition') IN ('BIGINT', 'UBIGINT')
        AND json_type(entry, 'timestamp') IN ('BIGINT', 'UBIGINT')
)
SELECT
    connection_id,
    upstream_topic,
    upstream_partition,
    count(*) AS positions,
    last(ms ORDER BY line_id, ms) AS resume_ms,
    strftime(epoch_ms(resume_ms), '%Y-%m-%d %H:%M:%S') AS resume_time
FROM positions
WHERE upstream_partition IS NOT NULL AND ms >= 0 AND ms < epoch_ms(TIMESTAMP '10000-01-01')
GROUP BY connection_id, upstream_topic, upstream_partition
