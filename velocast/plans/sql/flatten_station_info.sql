-- One row per listed station of accepted station-information records.
WITH
feed_source AS (SELECT * FROM feed_messages),
@include _feed_routes
,
@include _feed_flat
SELECT * FROM info_rows
