-- Running mae along each city's rows of stand-in predictions.
WITH
@include _typed_history
,
@include _cleaned_history
,
@include _running
SELECT city_name, row_number, "timestamp", label, prediction, ae / row_number AS cumulative_mae FROM running
