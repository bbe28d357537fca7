WITH members AS (
    SELECT domain, user_name, count(*) OVER (PARTITION BY domain) AS creators
    FROM {{archive}}
    WHERE domain IS NOT NULL AND user_id IS NOT NULL AND user_name IS NOT NULL AND is_bot IS NOT true
    GROUP BY domain, user_name
)
SELECT
    a.domain AS domain_a,
    b.domain AS domain_b,
    a.creators AS creators_a,
    b.creators AS creators_b,
    count(*) AS shared_creators,
    count(*) / (a.creators + b.creators - count(*)) AS similarity
FROM members AS a JOIN members AS b ON a.user_name = b.user_name AND a.domain < b.domain
GROUP BY a.domain, b.domain, a.creators, b.creators
