-- The polls of all four feeds, each once.
SELECT feed, poll_id, system_id::VARCHAR AS source_id, fetched_at, http_status, error, body FROM bike_polls
UNION
SELECT 'weather', poll_id, region_id, fetched_at, http_status, error, body FROM weather_polls
