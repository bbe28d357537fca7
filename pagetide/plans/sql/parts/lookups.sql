-- Lookup requests with their argument as `number`, which is null unless it is a valid id.
SELECT *, CASE WHEN regexp_full_match(argument, '[0-9]+') THEN try_cast(argument AS BIGINT) END AS number
FROM lookup_requests
