-- Typed history with weather NULLs filled by global means.
WITH
@include _typed_history
,
@include _cleaned_history
SELECT * FROM imputed
