SELECT station_id, region_id AS site_region_id,
       2 * 6371000 * asin(sqrt(
           sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
       )) AS distance_m
FROM positions a
LEFT JOIN weather_sites b ON abs(b.lat) <= 90 AND abs(b.lon) <= 180
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_m, region_id) = 1
