-- Feed records over ten minutes behind the newest earlier record of their topic partition.
WITH r AS (
  SELECT topic, "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM feed_messages
)
SELECT topic, "partition", "offset", "timestamp",
       CAST(floor((epoch_us(newest) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS lateness_seconds
FROM r WHERE epoch_us(newest) - epoch_us("timestamp") > 600000000
