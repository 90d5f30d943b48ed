-- City-hours paired with each observation of the same city in the hour.
WITH
@include _kept_readings
,
@include _city_hours
SELECT h.city_name, h.window_start, w.obs_id, w.observed_at
FROM city_hours h JOIN weather w ON h.city_name = w.city_name AND h.window_start = w.window_start
