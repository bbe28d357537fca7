WITH ranges AS {{requested_ranges}}
SELECT
    request_id,
    200 AS status,
    (row_number() OVER (
        PARTITION BY request_id ORDER BY count(*) DESC, id, name
    ))::INTEGER AS list_position,
    id,
    name,
    count(*) AS number_of_pages
FROM ranges JOIN stored_users ON ingest_ts BETWEEN range_start AND range_end
GROUP BY request_id, id, name
UNION ALL
SELECT request_id, 422, NULL, NULL, NULL, NULL
FROM ranges
WHERE range_start IS NULL OR range_end IS NULL
