-- Each kept reading with the newest observation of its city at or before its arrival.
WITH
@include _kept_readings
,
weather AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY city_name, observed_at ORDER BY obs_id DESC) AS rn FROM weather_obs
  ) WHERE rn = 1
)
SELECT k.reading_id, k.city_name, k.received_at, k.utilisation_rate, w.obs_id, w.observed_at,
       w.temperature, w.wind_speed, w.precipitation, w.cloudiness
FROM kept k ASOF LEFT JOIN weather w ON k.city_name = w.city_name AND k.received_at >= w.observed_at
