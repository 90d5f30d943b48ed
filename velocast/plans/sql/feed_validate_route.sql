-- Routing outcome of every feed record.
WITH
feed_source AS (SELECT * FROM feed_messages),
@include _feed_routes
SELECT topic, "partition", "offset", reject_reason IS NULL AS accepted, reject_reason FROM routes
