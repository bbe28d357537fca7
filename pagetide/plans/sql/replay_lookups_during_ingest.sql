WITH events AS {{topic_events}},
asked AS {{lookups}},
user_rows AS (
    SELECT id, ingest_ts, TIMESTAMPTZ '-infinity' AS since FROM stored_users
    UNION ALL
    SELECT user_id, ingest_ts, ingest_ts FROM events
),
page_rows AS (
    SELECT id, domain, title, 0 AS written, TIMESTAMPTZ '-infinity' AS since FROM stored_pages
    UNION ALL
    SELECT page_id, domain, page_title, written, ingest_ts
    FROM events
    WHERE page_id IS NOT NULL AND domain IS NOT NULL
),
pages_seen AS (
    SELECT request_id, domain, title, written
    FROM asked JOIN page_rows ON id = number AND since <= requested_at
    WHERE endpoint = 'page'
    QUALIFY domain = max(domain) OVER (PARTITION BY request_id)
),
answers (request_id, found, number_of_pages, domain, title) AS (
    SELECT request_id, true, NULL, domain, arg_max(title, written) FROM pages_seen GROUP BY ALL
    UNION ALL
    SELECT request_id, true, count(DISTINCT ingest_ts), NULL, NULL
    FROM asked JOIN user_rows ON id = number AND since <= requested_at
    WHERE endpoint = 'user'
    GROUP BY request_id
    UNION ALL
    SELECT request_id, true, count(DISTINCT id), NULL, NULL
    FROM asked JOIN page_rows ON domain = argument AND since <= requested_at
    WHERE endpoint = 'domain' AND argument != ''
    GROUP BY request_id
)
SELECT
    request_id,
    CASE
        WHEN found THEN 200
        WHEN endpoint IN ('page', 'user') AND number IS NULL THEN 422
        WHEN endpoint = 'domain' AND coalesce(argument, '') = '' THEN 422
        ELSE 404
    END AS status,
    number_of_pages,
    domain,
    title
FROM asked LEFT JOIN answers USING (request_id)
