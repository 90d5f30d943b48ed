-- Deduplicated readings whose station no snapshot lists.
SELECT reading_id, station_id, received_at
FROM (SELECT DISTINCT ON (reading_id) * FROM status_readings) r
WHERE station_id NOT IN (SELECT station_id FROM station_snapshots)
