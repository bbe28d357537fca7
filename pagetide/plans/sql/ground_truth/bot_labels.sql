SELECT user_id, bool_or(is_bot) AS is_bot, user_id % 5 = 0 AS held_out
FROM {{archive}}
WHERE user_id IS NOT NULL
GROUP BY ALL
