SELECT
    user_id,
    log10(count(*)) AS volume,
    avg((page_is_redirect IS true)::INTEGER) AS redirect_share,
    avg((page_namespace IS NOT DISTINCT FROM 0)::INTEGER) AS article_share,
    avg((rev_minor_edit IS true)::INTEGER) AS minor_share
FROM (SELECT DISTINCT * FROM {{archive}})
WHERE user_id IS NOT NULL
GROUP BY ALL
