-- The range of each `users` request. A bound is null unless it prints back as it was written.
SELECT
    request_id,
    CASE WHEN coalesce(start_arg, '') = '' THEN date_trunc('day', requested_at)
        WHEN strftime(try_cast(start_arg AS TIMESTAMPTZ), '%Y-%m-%dT%H:%M:%SZ') = start_arg
        THEN try_cast(start_arg AS TIMESTAMPTZ) END AS range_start,
    CASE WHEN coalesce(end_arg, '') = '' THEN requested_at
        WHEN strftime(try_cast(end_arg AS TIMESTAMPTZ), '%Y-%m-%dT%H:%M:%SZ') = end_arg
        THEN try_cast(end_arg AS TIMESTAMPTZ) END AS range_end
FROM report_requests
WHERE endpoint = 'users'
