SELECT id, arg_max(name, written) AS name, arg_max(page_id, written) AS page_id, ingest_ts
FROM (
    SELECT id, name, page_id, ingest_ts, 0 AS written FROM stored_users
    UNION ALL
    SELECT user_id, user_name, page_id, ingest_ts, written FROM {{topic_events}}
)
WHERE id IS NOT NULL
GROUP BY id, ingest_ts
