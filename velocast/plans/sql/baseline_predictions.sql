-- Each cleaned row predicted by its city's mean label at the same UTC hour.
WITH
@include _typed_history
,
@include _cleaned_history
SELECT * FROM baseline
