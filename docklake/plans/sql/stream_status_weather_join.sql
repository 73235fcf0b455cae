SELECT station_id, w.region_id, s._extracted_at AS status_at, w._extracted_at AS weather_at, num_bikes_available,
       temp, rain_1h
FROM station_status s
JOIN station_regions USING (station_id)
JOIN weather_readings w ON w.region_id = station_regions.region_id
    AND epoch_us(s._extracted_at) BETWEEN epoch_us(w._extracted_at) - 300000000
                                      AND epoch_us(w._extracted_at) + 300000000
