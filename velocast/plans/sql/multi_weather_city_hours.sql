-- City-hours with two or more matching observations.
WITH
@include _kept_readings
,
@include _city_hours
SELECT h.city_name, h.window_start, count(*) AS observations
FROM city_hours h JOIN weather w ON h.city_name = w.city_name AND h.window_start = w.window_start
GROUP BY h.city_name, h.window_start HAVING count(*) >= 2
