-- City statistics over every 24 hours that end on a full hour, straight from the readings.
WITH
@include _kept_readings
,
ends AS (
  SELECT unnest(generate_series(min(date_trunc('hour', received_at)), max(date_trunc('hour', received_at)), INTERVAL 1 HOUR))
         + INTERVAL 1 HOUR AS window_end
  FROM status_readings
)
SELECT city_name, window_end, count(*) AS readings, avg(utilisation_rate) AS avg_utilisation,
       max(utilisation_rate) AS max_utilisation, min(utilisation_rate) AS min_utilisation,
       stddev_samp(utilisation_rate) AS stddev_utilisation
FROM ends JOIN kept ON received_at < window_end AND received_at >= window_end - INTERVAL 24 HOUR
GROUP BY city_name, window_end
