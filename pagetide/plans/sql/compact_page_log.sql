SELECT
    try_cast(page_id AS BIGINT) AS id,
    domain,
    meta.uri AS url,
    page_title AS title,
    try_cast(page_namespace AS INTEGER) AS namespace,
    ingest_ts,
    record_id,
    count(DISTINCT record_id) OVER (PARTITION BY id, domain) AS versions
FROM {{archive}}
WHERE regexp_full_match(page_id, '[+-]?[0-9]+') AND id IS NOT NULL AND domain IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, domain ORDER BY ingest_ts DESC, record_id DESC) = 1
