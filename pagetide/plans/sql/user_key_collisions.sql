SELECT * EXCLUDE (page_ids), [page FOR page IN page_ids IF page != kept_page_id] AS lost_page_ids
FROM (
    SELECT
        user_id AS id,
        ingest_ts,
        count(*) AS records,
        arg_max(page_id, written) AS kept_page_id,
        list(DISTINCT page_id ORDER BY page_id) AS page_ids
    FROM {{topic_events}}
    WHERE user_id IS NOT NULL AND page_id IS NOT NULL
    GROUP BY user_id, ingest_ts
)
WHERE len(page_ids) > 1
