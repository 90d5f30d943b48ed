-- Records as UTF-8 text with their record time; text of invalid UTF-8 values is left NULL here.
SELECT topic, "partition", "offset", try(decode(key)) AS message_key, try(decode(value)) AS json,
       "timestamp" AS event_time
FROM feed_messages
