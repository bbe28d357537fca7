WITH lines AS (
    SELECT
        *,
        regexp_extract(line_text, '^[^:]*') AS field,
        regexp_replace(line_text, '^[^:]*:? ?', '') AS content,
        min(line_id) FILTER (line_text = '') OVER (
            PARTITION BY connection_id ORDER BY line_id DESC
        ) AS block_end
    FROM feed_lines
),
blocks AS (
    SELECT
        connection_id,
        block_end,
        min(line_id) FILTER (field = 'data') AS line_id,
        string_agg(content, chr(10) ORDER BY line_id) FILTER (field = 'data') AS message,
        arg_max(content, line_id) FILTER (field = 'event') AS event,
        arg_max(content, line_id) FILTER (field = 'id') AS id
    FROM lines
    WHERE block_end IS NOT NULL
    GROUP BY connection_id, block_end
)
SELECT
    line_id,
    connection_id,
    coalesce(nullif(event, ''), 'message') AS event_type,
    last_value(id IGNORE NULLS) OVER (PARTITION BY connection_id ORDER BY block_end) AS last_event_id,
    message
FROM blocks
QUALIFY line_id IS NOT NULL
