-- One row per station reading of accepted station-status records.
WITH
feed_source AS (SELECT * FROM feed_messages),
@include _feed_routes
,
@include _feed_flat
SELECT * FROM status_rows
