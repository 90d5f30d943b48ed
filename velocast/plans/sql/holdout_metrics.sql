-- RMSE, MAE, SST and R squared per city of the stand-in predictions.
WITH
@include _typed_history
,
@include _cleaned_history
, m AS (
  SELECT city_name, count(*) AS "rows", sqrt(avg((prediction - label) * (prediction - label))) AS rmse,
         avg(abs(prediction - label)) AS mae, sum((prediction - label) * (prediction - label)) AS sse,
         avg(label) AS mean_label
  FROM baseline GROUP BY city_name
), s AS (
  SELECT b.city_name, sum((b.label - m.mean_label) * (b.label - m.mean_label)) AS sst
  FROM baseline b JOIN m USING (city_name) GROUP BY b.city_name
)
SELECT m.city_name, m."rows", m.rmse, m.mae, s.sst, CASE WHEN s.sst <> 0 THEN 1 - m.sse / s.sst END AS r2
FROM m JOIN s USING (city_name)
