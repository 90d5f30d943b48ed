-- Global means over the typed history.
WITH
@include _typed_history
SELECT avg(temperature) AS mean_temperature, avg(wind_speed) AS mean_wind_speed,
       avg(precipitation) AS mean_precipitation, avg(cloudiness) AS mean_cloudiness,
       avg(average_docking_station_utilisation) AS mean_label
FROM typed
