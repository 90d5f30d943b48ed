-- Hourly city utilisation statistics joined to every observation of the hour.
WITH
@include _kept_readings
,
@include _city_hours
SELECT h.window_start AS timestamp, h.city_name, w.obs_id, w.temperature, w.wind_speed,
       w.precipitation, w.cloudiness,
       h.avg_utilisation AS average_docking_station_utilisation,
       h.max_utilisation AS max_docking_station_utilisation,
       h.min_utilisation AS min_docking_station_utilisation,
       h.stddev_utilisation AS std_dev_docking_station_utilisation
FROM city_hours h JOIN weather w ON h.city_name = w.city_name AND h.window_start = w.window_start
