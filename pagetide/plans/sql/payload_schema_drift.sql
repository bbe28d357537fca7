WITH objects AS (
    SELECT ingest_ts, prefix, json_extract(doc, place) AS members
    FROM {{topic_documents}},
        (VALUES ('', '$'), ('meta.', '$.meta'), ('performer.', '$.performer')) AS levels (prefix, place)
),
fields AS (
    SELECT
        ingest_ts,
        prefix || unnest(json_keys(members)) AS path,
        unnest(json_type(members, '$.*')) AS kind
    FROM objects
    WHERE json_type(members) = 'OBJECT'
)
SELECT
    path,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    path IN (
        '$schema', 'meta', 'meta.uri', 'meta.request_id', 'meta.id', 'meta.dt', 'meta.domain',
        'meta.stream', 'meta.topic', 'meta.partition', 'meta.offset', 'database', 'page_id',
        'page_title', 'page_namespace', 'rev_id', 'rev_timestamp', 'rev_sha1', 'rev_minor_edit',
        'rev_len', 'rev_content_model', 'rev_content_format', 'performer', 'performer.user_text',
        'performer.user_groups', 'performer.user_is_bot', 'performer.user_id',
        'performer.user_registration_dt', 'performer.user_edit_count', 'page_is_redirect',
        'comment', 'parsedcomment'
    ) AS declared,
    count(*) AS records,
    min(ingest_ts) AS first_seen,
    max(ingest_ts) AS last_seen
FROM fields
GROUP BY ALL
