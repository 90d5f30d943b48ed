-- Typed history: strict time and decimal parsing of the trimmed text cells.
typed AS (
  SELECT
    CASE WHEN regexp_matches(trim("timestamp"), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
         THEN timezone('UTC', try_strptime(trim("timestamp"), '%Y-%m-%d %H:%M:%S')) END AS "timestamp",
    trim(city_name) AS city_name,
    CASE WHEN regexp_matches(trim(temperature), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(temperature) AS DOUBLE) END AS temperature,
    CASE WHEN regexp_matches(trim(wind_speed), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(wind_speed) AS DOUBLE) END AS wind_speed,
    CASE WHEN regexp_matches(trim(precipitation), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(precipitation) AS DOUBLE) END AS precipitation,
    CASE WHEN regexp_matches(trim(cloudiness), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(cloudiness) AS DOUBLE) END AS cloudiness,
    CASE WHEN regexp_matches(trim(average_docking_station_utilisation), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(average_docking_station_utilisation) AS DOUBLE) END AS average_docking_station_utilisation,
    CASE WHEN regexp_matches(trim(max_docking_station_utilisation), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(max_docking_station_utilisation) AS DOUBLE) END AS max_docking_station_utilisation,
    CASE WHEN regexp_matches(trim(min_docking_station_utilisation), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(min_docking_station_utilisation) AS DOUBLE) END AS min_docking_station_utilisation,
    CASE WHEN regexp_matches(trim(std_dev_docking_station_utilisation), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(std_dev_docking_station_utilisation) AS DOUBLE) END AS std_dev_docking_station_utilisation
  FROM usage_history
)
