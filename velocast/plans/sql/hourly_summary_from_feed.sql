-- Hourly summary from the feed log: accepted first copies, latest station info, weather per record.
WITH
feed_source AS (
  SELECT DISTINCT ON (topic, key, value, "timestamp") *
  FROM feed_messages ORDER BY topic, key, value, "timestamp", "partition", "offset"
),
@include _feed_routes
,
@include _feed_flat
,
info AS (
  SELECT station_id, capacity, city_name
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id
                                     ORDER BY snapshot_time DESC, "partition" DESC, "offset" DESC) AS rn
        FROM info_rows) WHERE rn = 1 AND city_name IS NOT NULL
),
rated AS (
  SELECT i.city_name, to_timestamp(floor(epoch(s.status_timestamp) / 3600) * 3600) AS window_start,
         CAST(s.num_bikes_available AS DOUBLE) / NULLIF(i.capacity, 0) * 100 AS u
  FROM status_rows s JOIN info i USING (station_id)
),
city_hours AS (
  SELECT city_name, window_start, avg(u) AS a, max(u) AS mx, min(u) AS mn, stddev_samp(u) AS sd
  FROM rated GROUP BY ALL
),
weather AS (
  SELECT *, to_timestamp(floor(epoch(weather_timestamp) / 3600) * 3600) AS window_start FROM weather_rows
)
SELECT h.window_start AS timestamp, h.city_name, w."partition" AS weather_partition,
       w."offset" AS weather_offset, w.temperature, w.wind_speed, w.precipitation, w.cloudiness,
       h.a AS average_docking_station_utilisation, h.mx AS max_docking_station_utilisation,
       h.mn AS min_docking_station_utilisation, h.sd AS std_dev_docking_station_utilisation
FROM city_hours h JOIN weather w ON h.city_name = w.city_name AND h.window_start = w.window_start
