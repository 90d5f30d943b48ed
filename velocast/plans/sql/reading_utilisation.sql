-- Each kept reading's utilisation rate.
WITH
@include _kept_readings
SELECT reading_id, station_id, city_name, utilisation_rate FROM kept
