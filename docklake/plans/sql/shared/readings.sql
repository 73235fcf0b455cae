-- A station's largest non-negative bike count at one stamp.
SELECT station_id, _extracted_at, timezone('America/New_York', _extracted_at) AS local_time,
       max(num_bikes_available) AS bikes
FROM station_status
WHERE num_bikes_available >= 0
GROUP BY ALL
