SELECT
    request_id,
    hours_ago::INTEGER AS hours_ago,
    time_start,
    time_end,
    [
        CASE WHEN entry IS NOT NULL THEN MAP {coalesce(entry.domain, 'null'): entry.created_pages} END
        FOR entry IN statistics
    ] AS statistics
FROM report_requests, range(1, 7) AS steps (hours_ago), stats_created_pages
WHERE endpoint = 'hourly_stats' AND time_start = hour(requested_at - to_hours(hours_ago))::VARCHAR
