-- Sample standard deviation of each feature over all cleaned rows.
WITH
@include _typed_history
,
@include _cleaned_history
,
@include _features
SELECT CAST(f.feature_index AS INTEGER) AS feature_index, f.feature_name, d.stddev FROM (VALUES (0, 'temperature'), (1, 'wind_speed'), (2, 'precipitation'), (3, 'cloudiness'),
                      (4, 'hour_of_day'), (5, 'day_of_week'), (6, 'is_weekend')) AS f(feature_index, feature_name)
JOIN (SELECT unnest([0, 1, 2, 3, 4, 5, 6]) AS i, unnest([s0, s1, s2, s3, s4, s5, s6]) AS stddev FROM devs) d
  ON d.i = f.feature_index
