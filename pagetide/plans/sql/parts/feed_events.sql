-- The events on the feed's data lines.
WITH documents AS (
    SELECT line_id, try(message::JSON) AS doc
    FROM {{feed_messages}}
    WHERE try(json_type(message)) = 'OBJECT'
)
SELECT * FROM {{typed_documents}}
