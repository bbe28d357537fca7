SELECT
    request_id,
    (row_number() OVER (
        PARTITION BY request_id ORDER BY count(*) DESC, id, name, page_id
    ))::INTEGER AS list_position,
    id,
    name,
    page_id,
    count(*) AS number_of_pages
FROM {{requested_ranges}} JOIN stored_users ON ingest_ts BETWEEN range_start AND range_end
GROUP BY request_id, id, name, page_id
