-- Hourly summary where each reading pairs with every snapshot row of its station.
WITH readings AS (
  SELECT DISTINCT ON (reading_id) reading_id, station_id, num_bikes_available, received_at
  FROM status_readings
),
pairs AS (
  SELECT c.city_name, to_timestamp(floor(epoch(r.received_at) / 3600) * 3600) AS window_start,
         CAST(r.num_bikes_available AS DOUBLE) / NULLIF(s.capacity, 0) * 100 AS u
  FROM readings r JOIN station_snapshots s USING (station_id) LEFT JOIN cities c ON c.city_id = s.city_id
),
city_hours AS (
  SELECT city_name, window_start, avg(u) AS a, max(u) AS mx, min(u) AS mn, stddev_samp(u) AS sd
  FROM pairs GROUP BY city_name, window_start
),
weather AS (
  SELECT *, to_timestamp(floor(epoch(observed_at) / 3600) * 3600) AS window_start
  FROM (SELECT DISTINCT ON (obs_id) * FROM weather_obs)
)
SELECT h.window_start AS timestamp, h.city_name, w.obs_id, w.temperature, w.wind_speed,
       w.precipitation, w.cloudiness, h.a AS average_docking_station_utilisation,
       h.mx AS max_docking_station_utilisation, h.mn AS min_docking_station_utilisation,
       h.sd AS std_dev_docking_station_utilisation
FROM city_hours h JOIN weather w ON h.city_name = w.city_name AND h.window_start = w.window_start
