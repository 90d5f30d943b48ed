-- The typed history.
WITH
@include _typed_history
SELECT * FROM typed
