-- The data lines of the feed, read token by token.
SELECT line_id, coalesce(array_to_string(tokens[2:], ' '), '') AS message
FROM (
    SELECT line_id, regexp_extract_all(line_text, '[^\t-\r\x{85}\p{Z}]+') AS tokens
    FROM feed_lines
)
WHERE tokens[1] = 'data:'
