-- Feature columns of the cleaned rows and their sample deviations.
feats AS (
  SELECT city_name, "timestamp", temperature AS f0, wind_speed AS f1, precipitation AS f2, cloudiness AS f3,
         CAST(hour_of_day AS DOUBLE) AS f4, CAST(day_of_week AS DOUBLE) AS f5,
         CASE WHEN day_of_week IN (1, 7) THEN 1.0 ELSE 0.0 END AS f6,
         average_docking_station_utilisation AS label
  FROM calendar
),
devs AS (
  SELECT stddev_samp(f0) AS s0, stddev_samp(f1) AS s1, stddev_samp(f2) AS s2, stddev_samp(f3) AS s3,
         stddev_samp(f4) AS s4, stddev_samp(f5) AS s5, stddev_samp(f6) AS s6
  FROM feats
)
