-- The cleaned training rows.
WITH
@include _typed_history
,
@include _cleaned_history
SELECT * FROM cleaned
