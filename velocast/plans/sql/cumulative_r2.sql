-- Running r2 along each city's rows of stand-in predictions.
WITH
@include _typed_history
,
@include _cleaned_history
,
@include _running
SELECT city_name, row_number, "timestamp", label, prediction, CASE WHEN sst <> 0 THEN 1 - sse / sst END AS cumulative_r2 FROM running
