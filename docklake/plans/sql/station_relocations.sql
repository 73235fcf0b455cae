WITH located AS (
    SELECT * FROM station_information
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
    QUALIFY row_number() OVER (PARTITION BY station_id, _extracted_at ORDER BY lat DESC, lon DESC) = 1
), steps AS (
    SELECT station_id, _extracted_at AS moved_at, lag(lat) OVER w AS old_lat, lag(lon) OVER w AS old_lon, lat, lon
    FROM located
    WINDOW w AS (PARTITION BY station_id ORDER BY _extracted_at)
)
SELECT *,
       2 * 6371000 * asin(least(1, sqrt(
           sin(radians(lat - old_lat) / 2) ** 2
           + cos(radians(old_lat)) * cos(radians(lat)) * sin(radians(lon - old_lon) / 2) ** 2
       ))) AS distance_m
FROM steps
WHERE old_lat IS NOT NULL AND distance_m >= 25
