WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY id ORDER BY ingest_ts)
            - row_number() OVER (PARTITION BY id, name ORDER BY ingest_ts) AS run
    FROM stored_users
    WHERE name IS NOT NULL
)
SELECT
    id,
    (row_number() OVER in_order)::INTEGER AS version,
    name,
    min(ingest_ts) AS valid_from,
    lead(min(ingest_ts)) OVER in_order AS valid_to,
    count(*) AS number_of_pages
FROM numbered
GROUP BY id, name, run
WINDOW in_order AS (PARTITION BY id ORDER BY min(ingest_ts))
