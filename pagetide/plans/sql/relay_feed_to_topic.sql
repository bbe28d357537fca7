SELECT line_id, message, json_valid(message) AS published, event_id
FROM {{feed_messages}} LEFT JOIN {{feed_events}} USING (line_id)
