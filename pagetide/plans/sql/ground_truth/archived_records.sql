-- What decoding the published archive must give back.
SELECT DISTINCT
    record_id, NULL AS record_key, event_id, event_time, page_id, page_title,
    performer.user_groups, comment
FROM {{archive}}
