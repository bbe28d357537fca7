-- Per page id, the row with the greatest domain.
SELECT *, count(*) OVER (PARTITION BY id) AS candidates
FROM stored_pages
QUALIFY row_number() OVER (PARTITION BY id ORDER BY domain DESC) = 1
