WITH offered AS (
    SELECT DISTINCT feed, poll_id, fetched_at, record_id AS id FROM accepted_records
    UNION SELECT 'weather', poll_id, _extracted_at, region_id FROM loaded_weather
), stored AS (
    SELECT 'status' AS feed, station_id AS id, _extracted_at AS fetched_at FROM station_status
    UNION SELECT 'stations', station_id, _extracted_at FROM station_information
    UNION SELECT 'regions', region_id, _extracted_at FROM system_regions
    UNION SELECT 'weather', region_id, _extracted_at FROM weather_readings
)
SELECT feed, poll_id, fetched_at, count(*) AS ids, count(stored.id) AS stored_ids,
       CASE stored_ids WHEN 0 THEN 'new' WHEN ids THEN 'stored' ELSE 'partly_stored' END AS state
FROM offered
LEFT JOIN stored USING (feed, id, fetched_at)
GROUP BY feed, poll_id, fetched_at
