SELECT feed, poll_id, system_id::VARCHAR AS source_id, fetched_at AS _extracted_at, record_count AS row_count
FROM bike_verdicts
WHERE reason IS NULL
UNION ALL
SELECT 'weather', poll_id, region_id, fetched_at, 1 FROM weather_verdicts WHERE reason IS NULL
