-- The rows that loading station_polls appends, with their poll; rental_uris is given as sorted entries.
SELECT poll_id, field['station_id'] AS station_id, field['name'] AS name, field['short_name'] AS short_name,
       field['lat']::DOUBLE AS lat, field['lon']::DOUBLE AS lon, field['capacity']::INT AS capacity,
       field['region_id'] AS region_id, field['station_type'] AS station_type,
       field['has_kiosk']::BOOLEAN AS has_kiosk,
       field['electric_bike_surcharge_waiver']::BOOLEAN AS electric_bike_surcharge_waiver,
       field['eightd_has_key_dispenser']::BOOLEAN AS eightd_has_key_dispenser,
       field['external_id'] AS external_id,
       field['rental_methods'] ->> '$[*]' AS rental_methods,
       list_sort(map_entries(field['rental_uris']::JSON::MAP(VARCHAR, VARCHAR))) AS rental_uris,
       field['eightd_station_services'] ->> '$[*]' AS eightd_station_services,
       fetched_at AS _extracted_at
FROM station_polls
JOIN accepted_records USING (poll_id, fetched_at)
WHERE feed = 'stations'
