-- Records per topic and validation outcome.
WITH
feed_source AS (SELECT * FROM feed_messages),
@include _feed_routes
SELECT topic, coalesce(reject_reason, 'accepted') AS outcome, count(*) AS records FROM routes GROUP BY ALL
