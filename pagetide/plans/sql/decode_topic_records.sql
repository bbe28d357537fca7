-- `->` keeps the quotes of a string, so casting its text fails for a mistyped number or flag.
SELECT
    record_partition,
    record_offset,
    ingest_ts,
    decode(record_key) AS record_key,
    doc ->> '$."$schema"' AS schema_uri,
    CASE WHEN json_type(doc, '$.meta') = 'OBJECT' THEN {
        'uri': url,
        'request_id': doc ->> '$.meta.request_id',
        'id': event_id,
        'dt': event_time,
        'domain': domain,
        'stream': doc ->> '$.meta.stream',
        'topic': doc ->> '$.meta.topic',
        'partition': try_cast(concat(doc -> '$.meta.partition', '') AS INTEGER),
        'offset': try_cast(concat(doc -> '$.meta.offset', '') AS BIGINT)
    } END AS meta,
    doc ->> '$.database' AS database,
    doc ->> '$.page_id' AS page_id,
    page_title,
    CASE WHEN json_type(doc, '$.page_namespace') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '$.page_namespace' AS BIGINT) END AS page_namespace,
    doc ->> '$.rev_id' AS rev_id,
    doc ->> '$.rev_timestamp' AS rev_timestamp,
    doc ->> '$.rev_sha1' AS rev_sha1,
    try_cast(concat(doc -> '$.rev_minor_edit', '') AS BOOLEAN) AS rev_minor_edit,
    try_cast(concat(doc -> '$.rev_len', '') AS BIGINT) AS rev_len,
    doc ->> '$.rev_content_model' AS rev_content_model,
    doc ->> '$.rev_content_format' AS rev_content_format,
    CASE WHEN json_type(doc, '$.performer') = 'OBJECT' THEN {
        'user_text': user_name,
        'user_groups': user_groups,
        'user_is_bot': is_bot,
        'user_id': user_id,
        'user_registration_dt': try_cast(doc ->> '$.performer.user_registration_dt' AS TIMESTAMPTZ),
        'user_edit_count': edit_count
    } END AS performer,
    try_cast(concat(doc -> '$.page_is_redirect', '') AS BOOLEAN) AS page_is_redirect,
    doc ->> '$.comment' AS comment,
    doc ->> '$.parsedcomment' AS parsedcomment
FROM {{topic_events}}
