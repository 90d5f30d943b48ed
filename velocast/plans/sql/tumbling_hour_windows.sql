-- Each deduplicated reading's UTC hour window.
SELECT reading_id, to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(received_at) / 3600) * 3600) + INTERVAL 1 HOUR AS window_end
FROM (SELECT DISTINCT ON (reading_id) reading_id, received_at FROM status_readings)
