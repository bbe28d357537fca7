SELECT
    id,
    count(*) AS number_of_pages,
    json_object('id', id, 'pages_ids', list(page_id ORDER BY ingest_ts DESC))::VARCHAR AS body
FROM stored_users
GROUP BY id
