-- Per column: cells, missing (NULL, empty or the NULL token after trimming) and unparsable cells.
WITH c AS (
  SELECT *, count(*) OVER () AS n FROM usage_history
)
SELECT 'timestamp' AS column_name, any_value(n) AS cells,
       count(*) FILTER (WHERE coalesce(trim("timestamp"), '') IN ('', 'NULL')) AS missing,
       count(*) FILTER (WHERE coalesce(trim("timestamp"), '') NOT IN ('', 'NULL')
         AND (NOT regexp_matches(trim("timestamp"), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              OR try_strptime(trim("timestamp"), '%Y-%m-%d %H:%M:%S') IS NULL)) AS unparsable
FROM c
UNION ALL
SELECT 'city_name', any_value(n), count(*) FILTER (WHERE coalesce(trim(city_name), '') IN ('', 'NULL')), 0 FROM c
UNION ALL
SELECT 'temperature', any_value(n), count(*) FILTER (WHERE coalesce(trim(temperature), '') IN ('', 'NULL')),
       count(*) FILTER (WHERE coalesce(trim(temperature), '') NOT IN ('', 'NULL') AND NOT regexp_matches(trim(temperature), '^[+-]?[0-9]+(\.[0-9]+)?$'))
FROM c
UNION ALL
SELECT 'wind_speed', any_value(n), count(*) FILTER (WHERE coalesce(trim(wind_speed), '') IN ('', 'NULL')),
       count(*) FILTER (WHERE coalesce(trim(wind_speed), '') NOT IN ('', 'NULL') AND NOT regexp_matches(trim(wind_speed), '^[+-]?[0-9]+(\.[0-9]+)?$'))
FROM c
UNION ALL
SELECT 'precipitation', any_value(n), count(*) FILTER (WHERE coalesce(trim(precipitation), '') IN ('', 'NULL')),
       count(*) FILTER (WHERE coalesce(trim(precipitation), '') NOT IN ('', 'NULL') AND NOT regexp_matches(trim(precipitation), '^[+-]?[0-9]+(\.[0-9]+)?$'))
FROM c
UNION ALL
SELECT 'cloudiness', any_value(n), count(*) FILTER (WHERE coalesce(trim(cloudiness), '') IN ('', 'NULL')),
       count(*) FILTER (WHERE coalesce(trim(cloudiness), '') NOT IN ('', 'NULL') AND NOT regexp_matches(trim(cloudiness), '^[+-]?[0-9]+(\.[0-9]+)?$'))
FROM c
UNION ALL
SELECT 'average_docking_station_utilisation', any_value(n), count(*) FILTER (WHERE coalesce(trim(average_docking_station_utilisation), '') IN ('', 'NULL')),
       count(*) FILTER (WHERE coalesce(trim(average_docking_station_utilisation), '') NOT IN ('', 'NULL') AND NOT regexp_matches(trim(average_docking_station_utilisation), '^[+-]?[0-9]+(\.[0-9]+)?$'))
FROM c
UNION ALL
SELECT 'max_docking_station_utilisation', any_value(n), count(*) FILTER (WHERE coalesce(trim(max_docking_station_utilisation), '') IN ('', 'NULL')),
       count(*) FILTER (WHERE coalesce(trim(max_docking_station_utilisation), '') NOT IN ('', 'NULL') AND NOT regexp_matches(trim(max_docking_station_utilisation), '^[+-]?[0-9]+(\.[0-9]+)?$'))
FROM c
UNION ALL
SELECT 'min_docking_station_utilisation', any_value(n), count(*) FILTER (WHERE coalesce(trim(min_docking_station_utilisation), '') IN ('', 'NULL')),
       count(*) FILTER (WHERE coalesce(trim(min_docking_station_utilisation), '') NOT IN ('', 'NULL') AND NOT regexp_matches(trim(min_docking_station_utilisation), '^[+-]?[0-9]+(\.[0-9]+)?$'))
FROM c
UNION ALL
SELECT 'std_dev_docking_station_utilisation', any_value(n), count(*) FILTER (WHERE coalesce(trim(std_dev_docking_station_utilisation), '') IN ('', 'NULL')),
       count(*) FILTER (WHERE coalesce(trim(std_dev_docking_station_utilisation), '') NOT IN ('', 'NULL') AND NOT regexp_matches(trim(std_dev_docking_station_utilisation), '^[+-]?[0-9]+(\.[0-9]+)?$'))
FROM c
