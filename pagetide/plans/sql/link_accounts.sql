WITH RECURSIVE used_names AS (
    SELECT domain, user_id, user_name, count(DISTINCT record_id) AS pages
    FROM {{archive}}
    WHERE domain IS NOT NULL AND user_id IS NOT NULL AND user_name IS NOT NULL
    GROUP BY ALL
),
links AS (
    SELECT DISTINCT a.user_name AS name, b.user_name AS other
    FROM used_names AS a JOIN used_names AS b USING (domain, user_id)
),
reachable AS (
    SELECT name, other FROM links
    UNION
    SELECT reachable.name, links.other FROM reachable JOIN links ON links.name = reachable.other
),
members AS (
    SELECT domain, user_id, person_name, sum(pages) AS pages
    FROM used_names
    JOIN (SELECT name, min(other) AS person_name FROM reachable GROUP BY name) ON name = user_name
    GROUP BY domain, user_id, person_name
)
SELECT
    domain,
    user_id,
    person_name,
    count(*) OVER (PARTITION BY person_name) AS accounts,
    (sum(pages) OVER (PARTITION BY person_name))::BIGINT AS person_pages
FROM members
