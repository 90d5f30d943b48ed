-- Weather city names equal to no city, with the city they match after trimming and lower-casing.
WITH names AS (
  SELECT city_name, count(*) AS observations
  FROM (SELECT DISTINCT ON (obs_id) * FROM weather_obs) GROUP BY city_name
),
folded AS (
  SELECT lower(regexp_replace(city_name, '^\s+|\s+$', '', 'g')) AS f,
         CASE WHEN count(*) = 1 THEN min(city_name) END AS folded_match
  FROM cities GROUP BY 1
)
SELECT n.city_name AS weather_city_name, f.folded_match, n.observations
FROM names n LEFT JOIN folded f ON lower(regexp_replace(n.city_name, '^\s+|\s+$', '', 'g')) = f.f
WHERE n.city_name IS NULL OR n.city_name NOT IN (SELECT city_name FROM cities)
