-- Capacity validity intervals per station over its distinct snapshot times.
WITH snaps AS (
  SELECT DISTINCT ON (station_id, snapshot_at) station_id, snapshot_at, capacity FROM station_snapshots
),
marked AS (
  SELECT *, (lag(snapshot_at) OVER w IS NULL OR lag(capacity) OVER w IS DISTINCT FROM capacity) AS opens
  FROM snaps WINDOW w AS (PARTITION BY station_id ORDER BY snapshot_at)
),
starts AS (SELECT * FROM marked WHERE opens)
SELECT station_id, capacity, snapshot_at AS valid_from,
       lead(snapshot_at) OVER (PARTITION BY station_id ORDER BY snapshot_at) AS valid_to,
       lead(snapshot_at) OVER (PARTITION BY station_id ORDER BY snapshot_at) IS NULL AS is_current
FROM starts
