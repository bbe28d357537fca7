WITH creations AS (
    SELECT user_id, user_name, page_id, ingest_ts, domain, url, page_title, namespace, written
    FROM {{topic_events}}
    UNION ALL SELECT id, name, page_id, ingest_ts, NULL, NULL, NULL, NULL, 0 FROM stored_users
    UNION ALL SELECT NULL, NULL, id, NULL, domain, url, title, namespace, 0 FROM stored_pages
)
FROM {{serving_rows}}
