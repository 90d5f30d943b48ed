-- One landed reading per reading_id.
SELECT DISTINCT ON (reading_id) * FROM status_readings
