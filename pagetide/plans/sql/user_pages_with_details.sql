SELECT
    users.id AS user_id, ingest_ts, page_id, coalesce(candidates, 0) AS candidates,
    domain, url, title, namespace
FROM stored_users AS users LEFT JOIN {{answering_pages}} AS answers ON answers.id = page_id
