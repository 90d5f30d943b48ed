-- Cleaned history: weather NULLs filled with global means (precipitation falls back to 0), incomplete rows dropped.
means AS (
  SELECT avg(temperature) AS t, avg(wind_speed) AS w, coalesce(avg(precipitation), 0.0) AS p, avg(cloudiness) AS c
  FROM typed
),
imputed AS (
  SELECT "timestamp", city_name, coalesce(temperature, t) AS temperature, coalesce(wind_speed, w) AS wind_speed,
         coalesce(precipitation, p) AS precipitation, coalesce(cloudiness, c) AS cloudiness,
         average_docking_station_utilisation, max_docking_station_utilisation,
         min_docking_station_utilisation, std_dev_docking_station_utilisation
  FROM typed, means
),
cleaned AS (
  SELECT * FROM imputed
  WHERE "timestamp" IS NOT NULL AND temperature IS NOT NULL AND wind_speed IS NOT NULL
    AND precipitation IS NOT NULL AND cloudiness IS NOT NULL AND average_docking_station_utilisation IS NOT NULL
    AND NOT isnan(temperature) AND NOT isnan(wind_speed) AND NOT isnan(precipitation)
    AND NOT isnan(cloudiness) AND NOT isnan(average_docking_station_utilisation)
),
calendar AS (
  SELECT *, CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour_of_day,
         CAST(dayofweek(timezone('UTC', "timestamp")) + 1 AS INTEGER) AS day_of_week
  FROM cleaned
),
baseline AS (
  SELECT c.city_name, c."timestamp", c.average_docking_station_utilisation AS label,
         avg(c.average_docking_station_utilisation) OVER (PARTITION BY c.city_name, c.hour_of_day) AS prediction
  FROM calendar c
)
