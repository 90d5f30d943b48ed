-- Running errors along each city's rows ordered by time, label and prediction.
running AS (
  SELECT city_name, row_number() OVER w AS row_number, "timestamp", label, prediction,
         sum((prediction - label) * (prediction - label)) OVER w AS sse,
         sum(abs(prediction - label)) OVER w AS ae,
         sum((label - avg_label) * (label - avg_label)) OVER (PARTITION BY city_name) AS sst
  FROM (SELECT *, avg(label) OVER (PARTITION BY city_name) AS avg_label FROM baseline)
  WINDOW w AS (PARTITION BY city_name ORDER BY "timestamp", label, prediction
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
