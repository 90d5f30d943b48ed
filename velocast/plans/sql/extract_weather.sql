-- Weather values of accepted weather records.
WITH
feed_source AS (SELECT * FROM feed_messages),
@include _feed_routes
,
@include _feed_flat
SELECT * FROM weather_rows
