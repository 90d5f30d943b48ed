-- Bikes taken per kind of weather, against the mean of the same local hour and kind of day.
WITH
@include _kept_readings
,
counted AS (
  SELECT station_id, received_at, num_bikes_available AS bikes
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id, received_at ORDER BY reading_id DESC) AS rn
        FROM readings WHERE num_bikes_available >= 0)
  WHERE rn = 1
),
changes AS (
  SELECT station_id, received_at, bikes - lag(bikes) OVER (PARTITION BY station_id ORDER BY received_at) AS change FROM counted
),
turnover AS (
  SELECT city_name, to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS window_start, sum(greatest(-change, 0)) AS taken
  FROM changes JOIN dimension USING (station_id) WHERE change IS NOT NULL AND city_name IS NOT NULL GROUP BY ALL
),
seen AS (
  SELECT city_name, window_start, description
  FROM (SELECT *, to_timestamp(floor(epoch(observed_at) / 3600) * 3600) AS window_start,
               row_number() OVER (PARTITION BY city_name, floor(epoch(observed_at) / 3600)
                                  ORDER BY observed_at DESC, obs_id DESC) AS rn
        FROM weather_obs)
  WHERE rn = 1
),
hours AS (
  SELECT t.city_name, t.taken, s.description, t.window_start::TIMESTAMPTZ AT TIME ZONE c.time_zone AS local
  FROM turnover t JOIN seen s ON t.city_name = s.city_name AND t.window_start = s.window_start
  JOIN (SELECT city_name, min(time_zone) AS time_zone FROM cities GROUP BY city_name) c ON c.city_name = t.city_name
),
compared AS (
  SELECT *, avg(taken) OVER (PARTITION BY city_name, hour(local), isodow(local) >= 6) AS usual FROM hours
)
SELECT city_name, description, count(*) AS hours, sum(taken) AS bikes_taken, sum(usual) AS usual_bikes_taken,
       sum(taken) / nullif(sum(usual), 0) AS use_ratio
FROM compared GROUP BY city_name, description
