-- Newest values per station with the first and last snapshot time.
SELECT s.station_id, s.city_id, s.name, s.address, s.capacity, f.first_seen, f.last_seen
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY snapshot_at DESC) AS rn FROM station_snapshots) s
JOIN (SELECT station_id, min(snapshot_at) AS first_seen, max(snapshot_at) AS last_seen
      FROM station_snapshots GROUP BY station_id) f USING (station_id)
WHERE s.rn = 1
