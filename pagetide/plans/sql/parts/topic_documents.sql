-- Topic records with their payload as `doc`, which is null unless it is one JSON object.
SELECT *, CASE WHEN try(json_type(decode(payload))) = 'OBJECT' THEN try(decode(payload)::JSON) END AS doc
FROM topic_records
