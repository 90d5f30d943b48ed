-- Hourly station statistics of every kept reading's rate.
WITH
@include _kept_readings
SELECT station_id, city_name, window_start, count(*) AS readings,
       avg(utilisation_rate) AS avg_utilisation, max(utilisation_rate) AS max_utilisation,
       min(utilisation_rate) AS min_utilisation, stddev_samp(utilisation_rate) AS stddev_utilisation
FROM kept GROUP BY station_id, city_name, window_start
