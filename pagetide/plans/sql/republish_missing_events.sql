SELECT event_id, line_id, count(*) OVER (PARTITION BY event_id) AS copies, domain, page_title
FROM {{feed_events}} ANTI JOIN {{topic_events}} USING (event_id)
WHERE event_id IS NOT NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY event_id)
