-- The topic's events in the window of the run at 2024-01-31 02:30 UTC.
SELECT *
FROM {{topic_events}}
WHERE event_time > TIMESTAMPTZ '2024-01-30 20:00:00Z'
    AND event_time < TIMESTAMPTZ '2024-01-31 02:00:00Z'
