-- The haversine distance between any two stations, by brute force.
SELECT a.station_id, b.station_id AS other_id,
       2 * 6371000 * asin(least(1, sqrt(
           sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
       ))) AS distance_m
FROM positions a
JOIN positions b ON a.station_id <> b.station_id
