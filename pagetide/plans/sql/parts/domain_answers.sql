SELECT
    request_id,
    CASE WHEN coalesce(argument, '') = '' THEN 422 WHEN domain IS NULL THEN 404 ELSE 200 END AS status,
    domain, number_of_pages
FROM lookup_requests
LEFT JOIN (
    SELECT domain, count(*) AS number_of_pages FROM stored_pages GROUP BY domain
) ON domain = nullif(argument, '')
WHERE endpoint = 'domain'
