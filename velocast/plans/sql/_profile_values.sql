-- The four profiled columns of the cleaned rows in long form.
vals AS (
  SELECT 'temperature' AS column_name, temperature AS x FROM cleaned
  UNION ALL SELECT 'wind_speed', wind_speed FROM cleaned
  UNION ALL SELECT 'precipitation', precipitation FROM cleaned
  UNION ALL SELECT 'average_docking_station_utilisation', average_docking_station_utilisation FROM cleaned
),
stats AS (
  SELECT column_name, count(*) AS m, min(x) AS lo, max(x) AS hi, stddev_samp(x) AS s,
         CAST(ceil(log2(count(*))) AS INTEGER) + 1 AS n
  FROM vals GROUP BY column_name
)
