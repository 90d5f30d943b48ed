-- Daily statistics of the network and its parts, each level straight from the readings.
WITH
@include _kept_readings
,
placed AS (
  SELECT CAST(k.received_at AS DATE) AS date, c.country_code, s.city_id, k.station_id, k.utilisation_rate AS u
  FROM kept k JOIN latest_snapshot s USING (station_id) JOIN cities c USING (city_id)
)
SELECT date,
       CASE grouping(country_code, city_id, station_id)
         WHEN 7 THEN 'network' WHEN 3 THEN 'country' WHEN 1 THEN 'city' ELSE 'station' END AS level,
       country_code, city_id, station_id, count(DISTINCT placed.station_id) AS stations, count(*) AS readings,
       avg(u) AS avg_utilisation, max(u) AS max_utilisation, min(u) AS min_utilisation, stddev_samp(u) AS stddev_utilisation
FROM placed
GROUP BY GROUPING SETS ((date), (date, country_code), (date, country_code, city_id), (date, country_code, city_id, station_id))
