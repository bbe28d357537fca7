SELECT
    record_partition,
    record_offset,
    CASE WHEN doc IS NULL THEN ['broken_payload'] ELSE [
        reason FOR reason IN [
            CASE WHEN page_id IS NULL THEN 'bad_page_id' END,
            CASE WHEN domain IS NULL THEN 'no_domain' END,
            CASE WHEN event_time IS NULL THEN 'bad_time' END,
            CASE WHEN namespace IS NULL AND json_type(doc, '$.page_namespace') != 'NULL'
                THEN 'bad_namespace' END,
            CASE WHEN user_id IS NULL AND json_type(doc, '$.performer.user_id') != 'NULL'
                THEN 'bad_user_id' END
        ] IF reason IS NOT NULL
    ] END AS reasons,
    payload
FROM {{topic_events}}
WHERE len(reasons) > 0
