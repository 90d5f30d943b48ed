-- Pearson correlation of every ordered pair of the four profiled columns.
WITH
@include _typed_history
,
@include _cleaned_history
,
@include _profile_values
, wide AS (
  SELECT temperature AS a, wind_speed AS b, precipitation AS c, average_docking_station_utilisation AS d FROM cleaned
), pairs AS (
  SELECT 'temperature' AS column_x, a AS x, 'temperature' AS column_y, a AS y FROM wide
  UNION ALL SELECT 'temperature', a, 'wind_speed', b FROM wide
  UNION ALL SELECT 'temperature', a, 'precipitation', c FROM wide
  UNION ALL SELECT 'temperature', a, 'average_docking_station_utilisation', d FROM wide
  UNION ALL SELECT 'wind_speed', b, 'temperature', a FROM wide
  UNION ALL SELECT 'wind_speed', b, 'wind_speed', b FROM wide
  UNION ALL SELECT 'wind_speed', b, 'precipitation', c FROM wide
  UNION ALL SELECT 'wind_speed', b, 'average_docking_station_utilisation', d FROM wide
  UNION ALL SELECT 'precipitation', c, 'temperature', a FROM wide
  UNION ALL SELECT 'precipitation', c, 'wind_speed', b FROM wide
  UNION ALL SELECT 'precipitation', c, 'precipitation', c FROM wide
  UNION ALL SELECT 'precipitation', c, 'average_docking_station_utilisation', d FROM wide
  UNION ALL SELECT 'average_docking_station_utilisation', d, 'temperature', a FROM wide
  UNION ALL SELECT 'average_docking_station_utilisation', d, 'wind_speed', b FROM wide
  UNION ALL SELECT 'average_docking_station_utilisation', d, 'precipitation', c FROM wide
  UNION ALL SELECT 'average_docking_station_utilisation', d, 'average_docking_station_utilisation', d FROM wide
)
SELECT column_x, column_y,
       CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN
         CASE WHEN column_x = column_y THEN 1.0 ELSE covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END END AS correlation
FROM pairs GROUP BY column_x, column_y
