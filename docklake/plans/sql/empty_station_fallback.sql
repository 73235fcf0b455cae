SELECT station_id, slot_start, count(other_id)::INT AS alternatives,
       first(other_id ORDER BY distance_m, other_id) AS fallback_id, min(distance_m) AS distance_m,
       first(other_bikes ORDER BY distance_m, other_id) AS fallback_bikes
FROM levels
JOIN positions USING (station_id)
LEFT JOIN (
    SELECT distances.*, slot, bikes AS other_bikes
    FROM distances
    JOIN levels ON levels.station_id = other_id
    WHERE distance_m <= 500 AND bikes > 0
) USING (station_id, slot)
WHERE bikes = 0
GROUP BY ALL
