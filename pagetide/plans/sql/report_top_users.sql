SELECT request_id, time_start IS NOT NULL AS found, time_start, time_end, users
FROM report_requests
LEFT JOIN stats_users ON time_start = hour(requested_at - INTERVAL 6 HOUR)::VARCHAR
WHERE endpoint = 'top_users'
