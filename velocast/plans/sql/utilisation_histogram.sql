-- Equal-width histograms with Sturges' bin count, empty bins included.
WITH
@include _typed_history
,
@include _cleaned_history
,
@include _profile_values
, bins AS (
  SELECT s.column_name, b.bin, s.lo, (s.hi - s.lo) / s.n AS w, s.n
  FROM stats s, LATERAL (SELECT unnest(range(1, s.n + 1)) AS bin) b
),
counted AS (
  SELECT v.column_name,
         CASE WHEN s.hi = s.lo THEN 1 ELSE least(s.n, CAST(floor((v.x - s.lo) / ((s.hi - s.lo) / s.n)) AS INTEGER) + 1) END AS bin,
         count(*) AS c
  FROM vals v JOIN stats s USING (column_name) GROUP BY ALL
)
SELECT b.column_name, CAST(b.bin AS INTEGER) AS bin, b.lo + (b.bin - 1) * b.w AS bin_low,
       b.lo + b.bin * b.w AS bin_high, coalesce(c.c, 0) AS "rows"
FROM bins b LEFT JOIN counted c ON c.column_name = b.column_name AND c.bin = b.bin
