-- Typed history with precipitation NULLs filled by its mean, or 0.0 when it has no value.
WITH
@include _typed_history
SELECT "timestamp", city_name, temperature, wind_speed,
       coalesce(precipitation, (SELECT avg(precipitation) FROM typed), 0.0) AS precipitation,
       cloudiness, average_docking_station_utilisation, max_docking_station_utilisation,
       min_docking_station_utilisation, std_dev_docking_station_utilisation
FROM typed
