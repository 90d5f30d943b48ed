-- Hourly city statistics and the deduplicated weather with its hour.
city_hours AS (
  SELECT city_name, window_start, window_start + INTERVAL 1 HOUR AS window_end,
         count(*) AS readings,
         avg(utilisation_rate) AS avg_utilisation, max(utilisation_rate) AS max_utilisation,
         min(utilisation_rate) AS min_utilisation, stddev_samp(utilisation_rate) AS stddev_utilisation
  FROM kept GROUP BY city_name, window_start
),
weather AS (
  SELECT *, to_timestamp(floor(epoch(observed_at) / 3600) * 3600) AS window_start
  FROM (SELECT DISTINCT ON (obs_id) * FROM weather_obs)
)
