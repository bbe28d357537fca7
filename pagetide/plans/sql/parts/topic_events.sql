-- The topic's events. `written` numbers the records in the order in which they count as written.
WITH documents AS {{topic_documents}}
SELECT *, row_number() OVER (ORDER BY ingest_ts, record_partition, record_offset) AS written
FROM {{typed_documents}}
