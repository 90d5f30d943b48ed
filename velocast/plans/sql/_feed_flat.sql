-- Flattened rows of accepted documents: station readings, station info and weather.
accepted AS (SELECT * FROM routes WHERE reject_reason IS NULL),
status_items AS (
  SELECT "partition", "offset", "timestamp", unnest(json_extract(doc, '$.data.stations[*]')) AS s
  FROM accepted WHERE topic = 'station_status_topic'
),
status_rows AS (
  SELECT "partition", "offset", json_extract_string(s, '$.station_id') AS station_id,
         CASE WHEN json_type(s, '$.num_bikes_available') IN ('BIGINT', 'UBIGINT')
               AND TRY_CAST(json_extract_string(s, '$.num_bikes_available') AS BIGINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(json_extract_string(s, '$.num_bikes_available') AS INTEGER) END AS num_bikes_available,
         CASE WHEN json_type(s, '$.num_docks_available') IN ('BIGINT', 'UBIGINT')
               AND TRY_CAST(json_extract_string(s, '$.num_docks_available') AS BIGINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(json_extract_string(s, '$.num_docks_available') AS INTEGER) END AS num_docks_available,
         "timestamp" AS status_timestamp
  FROM status_items
),
info_items AS (
  SELECT "partition", "offset", "timestamp", try(decode(key)) AS system_id,
         unnest(json_extract(doc, '$.data.stations[*]')) AS s
  FROM accepted WHERE topic = 'station_information_topic'
),
info_rows AS (
  SELECT i."partition", i."offset", json_extract_string(s, '$.station_id') AS station_id,
         CASE WHEN json_type(s, '$.capacity') IN ('BIGINT', 'UBIGINT')
               AND TRY_CAST(json_extract_string(s, '$.capacity') AS BIGINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(json_extract_string(s, '$.capacity') AS INTEGER) END AS capacity,
         c.city_name, i."timestamp" AS snapshot_time
  FROM info_items i LEFT JOIN cities c ON c.system_id = i.system_id
),
weather_rows AS (
  SELECT "partition", "offset", json_extract_string(doc, '$.name') AS city_name,
         CAST(json_extract_string(doc, '$.main.temp') AS DOUBLE) AS temperature,
         CAST(json_extract_string(doc, '$.wind.speed') AS DOUBLE) AS wind_speed,
         CASE WHEN json_type(doc, '$.clouds.all') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               AND trunc(CAST(json_extract_string(doc, '$.clouds.all') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647
              THEN CAST(trunc(CAST(json_extract_string(doc, '$.clouds.all') AS DOUBLE)) AS INTEGER) END AS cloudiness,
         TRY_CAST(json_extract_string(doc, '$.rain."1h"') AS DOUBLE) AS precipitation,
         "timestamp" AS weather_timestamp
  FROM accepted WHERE topic = 'weather_topic'
)
