SELECT domain, count(*) AS number_of_pages FROM stored_pages GROUP BY domain
