-- Hourly city statistics of every kept reading's rate.
WITH
@include _kept_readings
,
@include _city_hours
SELECT * FROM city_hours
