WITH creations AS (
    SELECT *, count(*) OVER (PARTITION BY domain) AS all_pages FROM {{archive}} WHERE domain IS NOT NULL
)
SELECT
    domain,
    user_group,
    count(*) AS created_pages,
    count(*) FILTER (is_bot) AS created_by_bots,
    count(DISTINCT user_id) AS creators,
    count(*) / all_pages AS page_share
FROM (SELECT *, unnest(list_distinct(performer.user_groups)) AS user_group FROM creations)
GROUP BY domain, user_group, all_pages
