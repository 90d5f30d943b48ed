-- The seven-element feature array and label of each cleaned row.
WITH
@include _typed_history
,
@include _cleaned_history
SELECT city_name, "timestamp",
       [temperature, wind_speed, precipitation, cloudiness, CAST(hour_of_day AS DOUBLE),
        CAST(day_of_week AS DOUBLE), CASE WHEN day_of_week IN (1, 7) THEN 1.0 ELSE 0.0 END] AS features,
       average_docking_station_utilisation AS label
FROM calendar
