-- Every missed run is carried out, and the last write to each key is kept.
WITH runs AS (
    SELECT due, due - INTERVAL 6 HOUR AS start
    FROM generate_series(
        TIMESTAMPTZ '2024-01-30 00:00:00Z', TIMESTAMPTZ '2024-01-31 02:00:00Z', INTERVAL 1 HOUR
    ) AS series (due)
),
seen AS (
    SELECT * FROM runs JOIN {{topic_events}} ON start < event_time AND event_time < due
),
hours AS (
    SELECT due, date_trunc('hour', event_time) AS hour, domain, count(domain) AS pages
    FROM seen GROUP BY ALL
),
bots AS (
    SELECT due, domain, count(*) FILTER (is_bot) AS pages FROM seen GROUP BY ALL
),
leaders AS (
    SELECT due, user_id, count(user_id) AS pages
    FROM seen GROUP BY due, user_id
    QUALIFY row_number() OVER (PARTITION BY due ORDER BY pages DESC, user_id) <= 20
),
writes (table_name, due, window_start, entries, pages) AS (
    SELECT 'stats_created_pages', due, hour, count(*), sum(pages) FROM hours GROUP BY due, hour
    UNION ALL
    SELECT 'stats_domains', due, start, count(pages), sum(pages)
    FROM runs LEFT JOIN bots USING (due) GROUP BY due, start
    UNION ALL
    SELECT 'stats_users', due, start, count(pages), sum(pages)
    FROM runs LEFT JOIN leaders USING (due) GROUP BY due, start
)
SELECT
    table_name,
    hour(window_start)::VARCHAR AS time_start,
    window_start,
    entries::INTEGER AS entries,
    coalesce(pages, 0)::BIGINT AS pages
FROM writes
QUALIFY due = max(due) OVER (PARTITION BY table_name, time_start)
