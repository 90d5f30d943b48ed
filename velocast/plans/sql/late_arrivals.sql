-- Readings over ten minutes behind the newest earlier reading of their ingest stream.
WITH r AS (
  SELECT *, max(received_at) OVER (PARTITION BY reading_id // 1099511627776 ORDER BY reading_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM (SELECT DISTINCT ON (reading_id) reading_id, station_id, received_at FROM status_readings)
)
SELECT reading_id, station_id, received_at,
       CAST(floor((epoch_us(newest) - epoch_us(received_at)) / 1000000) AS BIGINT) AS lateness_seconds
FROM r WHERE epoch_us(newest) - epoch_us(received_at) > 600000000
