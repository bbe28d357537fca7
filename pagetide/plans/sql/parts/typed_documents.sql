-- The rows of `documents` with the event in `doc` as flat, typed columns.
SELECT
    *,
    doc ->> '$.meta.id' AS event_id,
    doc ->> '$.meta.domain' AS domain,
    doc ->> '$.meta.uri' AS url,
    doc ->> '$.page_title' AS page_title,
    doc ->> '$.performer.user_text' AS user_name,
    CASE WHEN regexp_full_match(doc ->> '$.meta.dt', '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
        THEN try_cast(doc ->> '$.meta.dt' AS TIMESTAMPTZ) END AS event_time,
    CASE WHEN regexp_full_match(doc ->> '$.page_id', '[+-]?[0-9]+')
        THEN try_cast(doc ->> '$.page_id' AS BIGINT) END AS page_id,
    CASE WHEN json_type(doc, '$.page_namespace') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '$.page_namespace' AS INTEGER) END AS namespace,
    CASE WHEN json_type(doc, '$.performer.user_id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '$.performer.user_id' AS BIGINT) END AS user_id,
    CASE WHEN json_type(doc, '$.performer.user_edit_count') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '$.performer.user_edit_count' AS BIGINT) END AS edit_count,
    CASE WHEN json_type(doc, '$.performer.user_is_bot') = 'BOOLEAN'
        THEN try_cast(doc ->> '$.performer.user_is_bot' AS BOOLEAN) END AS is_bot,
    CASE WHEN json_type(doc, '$.performer.user_groups') = 'ARRAY'
        THEN doc ->> '$.performer.user_groups[*]' END AS user_groups
FROM documents
