SELECT
    id,
    domain,
    title,
    max(domain) OVER (PARTITION BY id) AS answering_domain,
    count(*) OVER (PARTITION BY id) AS domains
FROM stored_pages
QUALIFY domain != answering_domain
