-- The rows of `creations`, once for each six-hour window that holds them strictly inside.
SELECT
    creations.*,
    date_trunc('hour', event_time) - to_hours(hours_back) AS window_start,
    window_start + INTERVAL 6 HOUR AS window_end
FROM creations, range(6) AS steps (hours_back)
WHERE window_start < event_time
