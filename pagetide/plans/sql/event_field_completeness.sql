WITH cells AS (
    SELECT ingest_ts::DATE AS ingest_date, unnest(map_entries(MAP {
        'meta.uri': meta.uri,
        'meta.dt': meta.dt::VARCHAR,
        'meta.domain': meta.domain,
        'page_id': page_id,
        'page_title': page_title,
        'page_namespace': page_namespace::VARCHAR,
        'performer.user_id': performer.user_id::VARCHAR,
        'performer.user_text': performer.user_text,
        'performer.user_is_bot': performer.user_is_bot::VARCHAR
    })) AS cell
    FROM page_events
)
SELECT
    ingest_date,
    cell.key AS field,
    count(*) AS records,
    count(*) - count(cell.value) AS null_count,
    null_count / records AS null_share,
    count(DISTINCT cell.value) AS distinct_values
FROM cells
GROUP BY ingest_date, field
