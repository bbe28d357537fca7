WITH answers (request_id, status, body) AS (
    SELECT request_id, status, json_object('id', id, 'url', url, 'title', title, 'namespace', namespace)
    FROM {{page_answers}}
    UNION ALL
    SELECT request_id, status, json_object('pages_ids', pages_ids)
    FROM {{user_answers}}
    UNION ALL
    SELECT request_id, status, json_object('domain', domain, 'number_of_pages', number_of_pages)
    FROM {{domain_answers}}
)
SELECT
    request_id,
    coalesce(answers.status, 404) AS status,
    CASE WHEN answers.status = 200 THEN body::VARCHAR END AS body
FROM lookup_requests LEFT JOIN answers USING (request_id)
