-- Each feature divided by its deviation without centring; 0.0 where the deviation is 0.
WITH
@include _typed_history
,
@include _cleaned_history
,
@include _features
SELECT city_name, "timestamp",
       [CASE WHEN s0 > 0 THEN f0 / s0 ELSE 0.0 END, CASE WHEN s1 > 0 THEN f1 / s1 ELSE 0.0 END,
        CASE WHEN s2 > 0 THEN f2 / s2 ELSE 0.0 END, CASE WHEN s3 > 0 THEN f3 / s3 ELSE 0.0 END,
        CASE WHEN s4 > 0 THEN f4 / s4 ELSE 0.0 END, CASE WHEN s5 > 0 THEN f5 / s5 ELSE 0.0 END,
        CASE WHEN s6 > 0 THEN f6 / s6 ELSE 0.0 END] AS scaled_features,
       label
FROM feats, devs
