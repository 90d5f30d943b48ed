-- Per city, the correlation of the label with each weather variable.
WITH
@include _typed_history
,
@include _cleaned_history
, pairs AS (
  SELECT city_name, 'temperature' AS weather_column, temperature AS x, average_docking_station_utilisation AS y FROM cleaned
  UNION ALL SELECT city_name, 'wind_speed', wind_speed, average_docking_station_utilisation FROM cleaned
  UNION ALL SELECT city_name, 'precipitation', precipitation, average_docking_station_utilisation FROM cleaned
  UNION ALL SELECT city_name, 'cloudiness', cloudiness, average_docking_station_utilisation FROM cleaned
)
SELECT city_name, weather_column, count(*) AS "rows",
       CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
FROM pairs GROUP BY ALL
