SELECT station_id, _extracted_at AS last_seen, last_reported,
       if(last_reported BETWEEN 1 AND polled + 600, polled - last_reported, NULL) AS lag_seconds,
       CASE
           WHEN _extracted_at + INTERVAL 1 HOUR < max(_extracted_at) OVER () THEN 'gone'
           WHEN lag_seconds IS NULL THEN 'unknown'
           WHEN lag_seconds > 3600 THEN 'silent'
           ELSE 'live'
       END AS state
FROM (SELECT *, epoch_us(_extracted_at) // 1000000 AS polled FROM station_status)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY _extracted_at DESC, last_reported DESC NULLS LAST) = 1
