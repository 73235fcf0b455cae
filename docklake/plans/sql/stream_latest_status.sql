SELECT DISTINCT ON (station_id)
       station_id, _extracted_at, last_reported, num_bikes_available, num_docks_available, is_renting
FROM loaded_status
ORDER BY ALL DESC NULLS LAST
