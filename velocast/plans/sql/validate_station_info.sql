-- Validity of each station_information_topic record under its contract.
WITH
feed_source AS (SELECT * FROM feed_messages),
@include _feed_routes
SELECT "partition", "offset", reject_reason IS NULL AS valid FROM routes WHERE topic = 'station_information_topic'
