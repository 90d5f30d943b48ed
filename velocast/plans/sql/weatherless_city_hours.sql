-- City-hours with readings and no matching observation.
WITH
@include _kept_readings
,
@include _city_hours
SELECT h.city_name, h.window_start, h.readings
FROM city_hours h
WHERE NOT EXISTS (SELECT 1 FROM weather w WHERE w.city_name = h.city_name AND w.window_start = h.window_start)
