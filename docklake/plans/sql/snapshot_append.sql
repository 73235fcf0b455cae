SELECT table_name, rows_before, rows_appended, rows_before + rows_appended AS rows_after, polls_rejected,
       greatest(newest_before, newest_at) AS newest_at
FROM (
    SELECT 'status' AS feed, 'station_status' AS table_name, count(*) AS rows_before,
           max(_extracted_at) AS newest_before
    FROM station_status
    UNION ALL SELECT 'stations', 'station_information', count(*), max(_extracted_at) FROM station_information
    UNION ALL SELECT 'regions', 'system_regions', count(*), max(_extracted_at) FROM system_regions
    UNION ALL SELECT 'weather', 'weather_readings', count(*), max(_extracted_at) FROM weather_readings
)
JOIN load_reports USING (feed)
