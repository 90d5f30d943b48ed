-- Changes of each station's state, in the feed's accepted status records up to ten minutes before the latest.
WITH
feed_source AS (SELECT * FROM feed_messages),
@include _feed_routes
,
status AS (SELECT * FROM routes WHERE reject_reason IS NULL AND topic = 'station_status_topic'),
items AS (
  SELECT "partition", "offset", "timestamp", unnest(json_extract(doc, '$.data.stations[*]')) AS s,
         generate_subscripts(json_extract(doc, '$.data.stations[*]'), 1) AS place
  FROM status
),
counts AS (
  SELECT "partition", "offset", place, "timestamp" AS changed_at, json_extract_string(s, '$.station_id') AS station_id,
         CASE WHEN json_type(s, '$.num_bikes_available') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(s, '$.num_bikes_available') AS INTEGER) END AS num_bikes_available,
         CASE WHEN json_type(s, '$.num_docks_available') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(s, '$.num_docks_available') AS INTEGER) END AS num_docks_available
  FROM items
),
readings AS (
  SELECT *, CASE WHEN num_bikes_available <= 0 THEN 'empty' WHEN num_docks_available <= 0 THEN 'full' ELSE 'available' END AS state
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id, changed_at
                                     ORDER BY "partition" DESC, "offset" DESC, place DESC) AS rn
        FROM counts WHERE num_bikes_available IS NOT NULL AND num_docks_available IS NOT NULL)
  WHERE rn = 1
),
pairs AS (
  SELECT *, lag(state) OVER (PARTITION BY station_id ORDER BY changed_at) AS previous_state FROM readings
)
SELECT station_id, changed_at, state, previous_state, num_bikes_available, num_docks_available
FROM pairs
WHERE state <> coalesce(previous_state, 'available')
  AND changed_at <= (SELECT max("timestamp") FROM status) - INTERVAL 10 MINUTE
