-- One landed observation per obs_id.
SELECT DISTINCT ON (obs_id) * FROM weather_obs
