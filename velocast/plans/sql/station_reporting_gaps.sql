-- Times over an hour without a reading, by a scan of each station's reading times.
WITH times AS (
  SELECT DISTINCT station_id, received_at FROM status_readings
),
pairs AS (
  SELECT *, lead(received_at) OVER (PARTITION BY station_id ORDER BY received_at) AS following,
         (SELECT max(received_at) FROM times) AS latest
  FROM times
),
listed AS (SELECT DISTINCT station_id FROM station_snapshots)
SELECT station_id, received_at AS silent_from, following AS silent_until,
       (epoch_us(coalesce(following, latest)) - epoch_us(received_at)) / 6e7 AS silent_minutes
FROM pairs JOIN listed USING (station_id)
WHERE epoch_us(coalesce(following, latest)) - epoch_us(received_at) > 3600000000
UNION ALL
SELECT station_id, NULL, NULL, NULL FROM listed WHERE station_id NOT IN (SELECT station_id FROM times)
