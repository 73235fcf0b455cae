-- Each station's newest real position.
SELECT station_id, lat, lon
FROM station_information
WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY _extracted_at DESC, lat DESC, lon DESC) = 1
