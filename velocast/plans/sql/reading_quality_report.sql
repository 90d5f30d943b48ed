-- Per station counts of dirty readings, capacity from the latest snapshot.
WITH readings AS (SELECT DISTINCT ON (reading_id) * FROM status_readings),
latest AS (
  SELECT station_id, capacity
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY snapshot_at DESC) AS rn
        FROM station_snapshots) WHERE rn = 1
),
rated AS (
  SELECT r.station_id, r.num_bikes_available AS b, l.station_id IS NOT NULL AS known,
         CAST(r.num_bikes_available AS DOUBLE) / NULLIF(l.capacity, 0) * 100 AS u
  FROM readings r LEFT JOIN latest l USING (station_id)
)
SELECT station_id, bool_or(known) AS known, count(*) AS readings,
       count(*) FILTER (WHERE b IS NULL) AS null_bikes,
       count(*) FILTER (WHERE b < 0) AS negative_bikes,
       count(*) FILTER (WHERE u > 100) AS over_capacity,
       count(*) FILTER (WHERE b IS NOT NULL AND u IS NULL) AS undefined_rate
FROM rated GROUP BY station_id
