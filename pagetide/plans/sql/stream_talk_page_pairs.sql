WITH creations AS {{archive}}
SELECT DISTINCT
    article.record_id AS article_record_id,
    talk.record_id AS talk_record_id,
    article.domain,
    article.page_title,
    article.event_time AS article_time,
    talk.event_time AS talk_time
FROM creations AS article
JOIN creations AS talk
    ON talk.domain = article.domain
    AND regexp_replace(talk.page_title, '^[^:]*:', '') = article.page_title
    AND talk.event_time BETWEEN article.event_time AND article.event_time + INTERVAL 24 HOUR
WHERE article.page_namespace = 0 AND talk.page_namespace = 1 AND contains(talk.page_title, ':')
