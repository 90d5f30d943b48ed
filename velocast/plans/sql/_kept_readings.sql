-- Deduplicated readings of listed stations with the current capacity, city and rate.
readings AS (
  SELECT DISTINCT ON (reading_id) reading_id, station_id, num_bikes_available, received_at
  FROM status_readings
),
latest_snapshot AS (
  SELECT station_id, city_id, name, capacity, snapshot_at
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY snapshot_at DESC) AS rn
        FROM station_snapshots)
  WHERE rn = 1
),
dimension AS (
  SELECT s.station_id, s.capacity, c.city_name
  FROM latest_snapshot s LEFT JOIN cities c USING (city_id)
),
kept AS (
  SELECT r.reading_id, r.station_id, d.city_name, d.capacity, r.num_bikes_available, r.received_at,
         CAST(r.num_bikes_available AS DOUBLE) / NULLIF(d.capacity, 0) * 100 AS utilisation_rate,
         to_timestamp(floor(epoch(r.received_at) / 3600) * 3600) AS window_start
  FROM readings r JOIN dimension d USING (station_id)
)
