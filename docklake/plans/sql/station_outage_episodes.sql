SELECT station_id, kind, min(_extracted_at) AS started_at, max(_extracted_at) AS last_at, count(*) AS readings,
       last(next_at ORDER BY _extracted_at) AS recovered_at
FROM zero_readings
GROUP BY station_id, kind, episode
