-- The first copy, by partition and offset, of each group of re-sent records.
SELECT DISTINCT ON (topic, key, value, "timestamp") topic, "partition", "offset", "timestamp", key, value
FROM feed_messages ORDER BY topic, key, value, "timestamp", "partition", "offset"
