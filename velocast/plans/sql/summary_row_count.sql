-- Number of rows of the stored hourly summary.
WITH
@include _kept_readings
,
@include _city_hours
SELECT count(*) AS stored_rows
FROM city_hours h JOIN weather w ON h.city_name = w.city_name AND h.window_start = w.window_start
