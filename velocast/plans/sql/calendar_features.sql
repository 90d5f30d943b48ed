-- UTC calendar features of each cleaned row.
WITH
@include _typed_history
,
@include _cleaned_history
SELECT city_name, "timestamp", hour_of_day, day_of_week,
       CASE WHEN day_of_week IN (1, 7) THEN 1 ELSE 0 END AS is_weekend
FROM calendar
