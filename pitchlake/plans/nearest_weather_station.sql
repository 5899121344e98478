SELECT team_id, station_id, distance_km FROM team_station
