SELECT
    CASE grouping(domain, page_namespace) WHEN 0 THEN 'namespace' WHEN 1 THEN 'domain' ELSE 'all' END AS grain,
    domain,
    page_namespace AS namespace,
    count(*) AS created_pages,
    count(*) FILTER (is_bot) AS by_bots,
    count(*) FILTER (is_bot IS NOT true AND user_id IS NOT NULL) AS by_registered,
    count(*) FILTER (is_bot IS NOT true AND user_id IS NULL) AS by_anonymous,
    count(*) FILTER (page_is_redirect) AS redirects,
    count(DISTINCT user_id) AS creators
FROM {{archive}}
GROUP BY ROLLUP (domain, page_namespace)
HAVING created_pages > 0
