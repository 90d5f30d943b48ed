-- Each kept reading with its station's current capacity and city.
WITH
@include _kept_readings
SELECT reading_id, station_id, city_name, capacity, num_bikes_available, received_at FROM kept
