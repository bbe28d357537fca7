SELECT domain, event_time::DATE AS event_date, count(DISTINCT user_name) AS creators
FROM {{archive}}
WHERE domain IS NOT NULL AND event_time IS NOT NULL AND user_name IS NOT NULL
GROUP BY CUBE (domain, event_date)
