SELECT DISTINCT domain FROM stored_pages
