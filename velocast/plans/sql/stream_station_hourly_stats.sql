-- Hourly station statistics of the hours closed by the readings watermark.
WITH
@include _kept_readings
SELECT station_id, city_name, window_start, count(*) AS readings,
       avg(utilisation_rate) AS avg_utilisation, max(utilisation_rate) AS max_utilisation,
       min(utilisation_rate) AS min_utilisation, stddev_samp(utilisation_rate) AS stddev_utilisation
FROM kept
WHERE window_start + INTERVAL 1 HOUR <= (SELECT max(received_at) FROM status_readings) - INTERVAL 10 MINUTE
GROUP BY station_id, city_name, window_start
