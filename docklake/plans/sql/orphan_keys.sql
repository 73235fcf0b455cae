SELECT problem, orphan_id, count(*) AS row_count, min(_extracted_at) AS first_seen, max(_extracted_at) AS last_seen
FROM (
    SELECT 'status_without_station' AS problem, station_id AS orphan_id, _extracted_at
    FROM station_status ANTI JOIN station_information USING (station_id)
    UNION ALL
    SELECT 'station_without_status', station_id, _extracted_at
    FROM station_information ANTI JOIN station_status USING (station_id)
    UNION ALL
    SELECT 'station_without_region', region_id, _extracted_at
    FROM station_information ANTI JOIN system_regions USING (region_id)
    UNION ALL
    SELECT 'region_without_weather', region_id, _extracted_at
    FROM system_regions ANTI JOIN weather_readings USING (region_id)
)
WHERE orphan_id IS NOT NULL
GROUP BY ALL
