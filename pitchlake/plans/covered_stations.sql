SELECT station_id, hourly_start, hourly_end FROM weather_stations
WHERE hourly_start < DATE '2008-01-01' AND hourly_end > DATE '2024-01-01'
