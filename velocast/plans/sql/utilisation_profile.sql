-- Mean utilisation per city, day of week (1 = Sunday) and UTC hour.
WITH
@include _kept_readings
SELECT city_name, CAST(dayofweek(received_at AT TIME ZONE 'UTC') + 1 AS INTEGER) AS day_of_week,
       CAST(hour(received_at AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
       count(*) AS readings, avg(utilisation_rate) AS avg_utilisation
FROM kept GROUP BY ALL
