SELECT DISTINCT station_id, to_timestamp(last_reported) AS reported_at, num_bikes_available, num_docks_available
FROM station_status
WHERE last_reported::HUGEINT - epoch_us(_extracted_at) // 1000000 BETWEEN -86400 AND 600
