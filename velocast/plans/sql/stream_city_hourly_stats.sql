-- Hourly city statistics of the hours closed by the readings watermark (latest arrival minus 10 minutes).
WITH
@include _kept_readings
,
@include _city_hours
SELECT * FROM city_hours
WHERE window_end <= (SELECT max(received_at) FROM status_readings) - INTERVAL 10 MINUTE
