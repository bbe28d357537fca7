SELECT user_id, count(*) AS number_of_pages
FROM {{archive}}
WHERE user_id IS NOT NULL
GROUP BY ALL
