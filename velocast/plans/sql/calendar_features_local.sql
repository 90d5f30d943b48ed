-- Calendar features in each city's own zone; NULL for unknown cities.
WITH
@include _typed_history
,
@include _cleaned_history
, local_time AS (
  SELECT c.city_name, c."timestamp", c."timestamp" AT TIME ZONE z.time_zone AS t
  FROM cleaned c LEFT JOIN cities z ON z.city_name = c.city_name
)
SELECT city_name, "timestamp", CAST(hour(t) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(t) + 1 AS INTEGER) AS day_of_week,
       CASE WHEN t IS NULL THEN NULL WHEN dayofweek(t) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM local_time
