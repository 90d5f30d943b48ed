-- Every feed record with its parsed document and routing outcome.
msgs AS (
  SELECT topic, "partition", "offset", "timestamp", key, value, try(decode(value)) AS txt
  FROM feed_source
),
docs AS (
  SELECT *, CASE WHEN json_valid(txt) THEN CAST(txt AS JSON) END AS doc FROM msgs
),
checked AS (
  SELECT *,
    CASE topic
      WHEN 'weather_topic' THEN coalesce(
        json_type(doc, '$.main.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND json_type(doc, '$.main.humidity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND json_type(doc, '$.wind.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND json_type(doc, '$.weather') = 'ARRAY'
        AND len(json_extract(doc, '$.weather[*]')) >= 1
        AND list_bool_and(list_transform(json_extract(doc, '$.weather[*]'),
              lambda x: coalesce(json_type(x, '$.description') = 'VARCHAR', false))), false)
      WHEN 'station_information_topic' THEN coalesce(
        json_type(doc, '$.last_updated') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND json_type(doc, '$.data.stations') = 'ARRAY'
        AND len(json_extract(doc, '$.data.stations[*]')) >= 1
        AND list_bool_and(list_transform(json_extract(doc, '$.data.stations[*]'),
              lambda x: coalesce(json_type(x, '$.station_id') = 'VARCHAR'
                            AND json_type(x, '$.name') = 'VARCHAR'
                            AND json_type(x, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                            AND json_type(x, '$.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false))), false)
      WHEN 'station_status_topic' THEN coalesce(
        json_type(doc, '$.last_updated') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND json_type(doc, '$.data.stations') = 'ARRAY'
        AND len(json_extract(doc, '$.data.stations[*]')) >= 1
        AND list_bool_and(list_transform(json_extract(doc, '$.data.stations[*]'),
              lambda x: coalesce(json_type(x, '$.station_id') = 'VARCHAR'
                            AND json_type(x, '$.num_bikes_available') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                            AND json_type(x, '$.num_docks_available') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false))), false)
    END AS meets
  FROM docs
),
routes AS (
  SELECT *,
    CASE WHEN topic NOT IN ('weather_topic', 'station_information_topic', 'station_status_topic') THEN 'unknown_topic'
         WHEN doc IS NULL THEN 'bad_json'
         WHEN NOT meets THEN 'contract' END AS reject_reason
  FROM checked
)
