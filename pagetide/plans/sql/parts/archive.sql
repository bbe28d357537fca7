-- The archived events with flat column names.
SELECT
    *,
    meta.id AS event_id,
    meta.dt AS event_time,
    meta.domain AS domain,
    performer.user_id AS user_id,
    performer.user_text AS user_name,
    performer.user_is_bot AS is_bot
FROM page_events
