SELECT poll_id, station_id, rental_methods, rental_uris, eightd_station_services FROM loaded_stations
