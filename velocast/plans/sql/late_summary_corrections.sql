-- City-hours whose live mean missed readings that came after the hour had closed.
WITH
@include _kept_readings
,
seen AS (
  SELECT reading_id, max(received_at) OVER (PARTITION BY reading_id // 1099511627776 ORDER BY reading_id
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM readings
),
marked AS (
  SELECT k.*, coalesce(window_start + INTERVAL 1 HOUR <= newest - INTERVAL 10 MINUTE, false) AS late
  FROM kept k JOIN seen USING (reading_id)
)
SELECT city_name, window_start, count(*) FILTER (NOT late) AS on_time_readings, count(*) FILTER (late) AS late_readings,
       avg(utilisation_rate) FILTER (NOT late) AS published_avg_utilisation, avg(utilisation_rate) AS corrected_avg_utilisation
FROM marked GROUP BY city_name, window_start HAVING count(*) FILTER (late) > 0
