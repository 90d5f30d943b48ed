-- Each city-hour's mean label with the same city's value exactly one hour later.
WITH
@include _typed_history
, hours AS (
  SELECT city_name, "timestamp", avg(average_docking_station_utilisation) AS label
  FROM typed WHERE "timestamp" IS NOT NULL AND average_docking_station_utilisation IS NOT NULL
  GROUP BY ALL
)
SELECT h.city_name, h."timestamp", h.label, n.label AS next_hour_label
FROM hours h LEFT JOIN hours n ON n.city_name = h.city_name AND n."timestamp" = h."timestamp" + INTERVAL 1 HOUR
