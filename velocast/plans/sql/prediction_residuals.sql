-- Absolute and squared error of each stand-in prediction.
WITH
@include _typed_history
,
@include _cleaned_history
SELECT *, abs(prediction - label) AS absolute_error, (prediction - label) * (prediction - label) AS squared_error
FROM baseline
