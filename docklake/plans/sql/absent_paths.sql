SELECT feed, poll_id, system_id::VARCHAR AS source_id, fetched_at, 'data.' || array_key AS path
FROM bike_verdicts
WHERE reason = 'missing_path'
UNION ALL
SELECT 'weather', poll_id, region_id, fetched_at, unnest(missing_paths) FROM weather_verdicts
