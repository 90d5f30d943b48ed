-- Archived payloads read back: every record with a valid UTF-8 value.
SELECT topic, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, decode(value) AS json
FROM feed_messages WHERE try(decode(value)) IS NOT NULL
