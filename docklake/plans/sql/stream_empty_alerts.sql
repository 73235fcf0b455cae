SELECT station_id, empty_since, min(_extracted_at) AS alert_at, last(next_at ORDER BY _extracted_at) AS cleared_at
FROM (
    SELECT *, min(_extracted_at) OVER (PARTITION BY station_id, episode) AS empty_since
    FROM zero_readings
    WHERE kind = 'empty'
)
WHERE _extracted_at >= empty_since + INTERVAL 30 MINUTE
GROUP BY ALL
