WITH stored AS (
    SELECT 'station_status' AS table_name, true AS copied, _extracted_at FROM station_status
    UNION ALL SELECT 'station_status', false, _extracted_at FROM loaded_status
    UNION ALL SELECT 'station_information', true, _extracted_at FROM station_information
    UNION ALL SELECT 'station_information', false, _extracted_at FROM loaded_stations
    UNION ALL SELECT 'system_regions', true, _extracted_at FROM system_regions
    UNION ALL SELECT 'system_regions', false, _extracted_at FROM loaded_regions
    UNION ALL SELECT 'weather_readings', true, _extracted_at FROM weather_readings
    UNION ALL SELECT 'weather_readings', false, _extracted_at FROM loaded_weather
)
SELECT table_name, 'orc' AS table_format, true AS managed, count(*) FILTER (copied) AS rows_copied,
       0::BIGINT AS rows_differing, count(copied) AS rows_after, count(DISTINCT _extracted_at) AS snapshots
FROM (SELECT unnest(['station_status', 'station_information', 'system_regions', 'weather_readings']) AS table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
