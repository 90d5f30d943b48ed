-- The nearest station with a bike or dock at every full hour, over all pairs of a city.
WITH stations AS (
  SELECT station_id, city_id, lat, lon
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY snapshot_at DESC) AS rn FROM station_snapshots)
  WHERE rn = 1
),
known AS (
  SELECT r.*, s.city_id, s.lat, s.lon FROM status_readings r JOIN stations s USING (station_id)
  WHERE num_bikes_available IS NOT NULL AND num_docks_available IS NOT NULL
),
newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id, received_at ORDER BY reading_id DESC) AS rn FROM known)
  WHERE rn = 1
),
hours AS (
  SELECT unnest(generate_series(date_trunc('hour', min(received_at) + INTERVAL 59 MINUTE + INTERVAL 59.999999 SECOND),
                                date_trunc('hour', max(received_at)), INTERVAL 1 HOUR)) AS checked_at
  FROM known
),
held AS (
  SELECT h.checked_at, n.* FROM (SELECT * FROM hours, (SELECT DISTINCT station_id FROM known)) h
  ASOF JOIN newest n ON h.station_id = n.station_id AND h.checked_at >= n.received_at
),
each AS (
  SELECT checked_at, station_id, city_id, lat, lon, 'bike' AS need, num_bikes_available AS n FROM held
  UNION ALL
  SELECT checked_at, station_id, city_id, lat, lon, 'dock' AS need, num_docks_available AS n FROM held
),
pairs AS (
  SELECT a.checked_at, a.station_id, a.need, b.station_id AS other,
         CAST(round(2 * 6371000 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))) AS BIGINT) AS distance_m
  FROM each a LEFT JOIN each b
    ON a.checked_at = b.checked_at AND a.city_id = b.city_id AND a.need = b.need AND b.n > 0
  WHERE a.n <= 0
)
SELECT checked_at, station_id, need, other AS redirect_station_id, distance_m
FROM (SELECT *, row_number() OVER (PARTITION BY checked_at, station_id, need ORDER BY distance_m, other) AS rn FROM pairs)
WHERE rn = 1
