SELECT domain, is_bot IS true AS by_bot, list(rev_len ORDER BY rev_len) AS sizes
FROM {{archive}}
WHERE domain IS NOT NULL AND rev_len IS NOT NULL
GROUP BY ALL
