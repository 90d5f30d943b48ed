-- One current row per station with its city name.
SELECT s.station_id, s.city_id, c.city_name, s.name, s.capacity, s.snapshot_at
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY snapshot_at DESC) AS rn
      FROM station_snapshots) s
LEFT JOIN cities c USING (city_id)
WHERE s.rn = 1
