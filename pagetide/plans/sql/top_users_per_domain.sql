SELECT
    event_time::DATE AS event_date,
    domain,
    (row_number() OVER (
        PARTITION BY event_date, domain ORDER BY count(*) DESC, user_id
    ))::INTEGER AS list_position,
    user_id,
    last(user_name ORDER BY event_time, user_name) FILTER (user_name IS NOT NULL) AS user_name,
    count(*) AS number_of_pages,
    count(*) / sum(count(*)) OVER (PARTITION BY event_date, domain) AS page_share
FROM {{archive}}
WHERE event_time IS NOT NULL AND domain IS NOT NULL AND user_id IS NOT NULL
GROUP BY event_date, domain, user_id
QUALIFY list_position <= 20
