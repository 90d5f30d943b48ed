-- Gaussian kernel density on 200 grid points with Scott's bandwidth.
WITH
@include _typed_history
,
@include _cleaned_history
,
@include _profile_values
, grid AS (
  SELECT s.*, g.i, s.lo + g.i * (s.hi - s.lo) / 199 AS gx, s.s * pow(s.m, -0.2) AS h
  FROM stats s, LATERAL (SELECT unnest(range(0, 200)) AS i) g
)
SELECT g.column_name, CAST(g.i AS INTEGER) AS point_index, g.gx AS x,
       CASE WHEN g.m >= 2 AND g.s > 0 THEN
         (SELECT sum(exp(-pow((g.gx - v.x) / g.h, 2) / 2)) FROM vals v WHERE v.column_name = g.column_name)
         / (g.m * g.h * sqrt(2 * pi())) END AS density
FROM grid g
