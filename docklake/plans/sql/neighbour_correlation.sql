SELECT a.station_id AS station_a, b.station_id AS station_b, distance_m, count(*) AS common_slots,
       if(min(a.bikes) < max(a.bikes) AND min(b.bikes) < max(b.bikes), corr(a.bikes, b.bikes), NULL) AS correlation
FROM distances
JOIN levels a ON a.station_id = distances.station_id
JOIN levels b ON b.station_id = other_id AND b.slot = a.slot
WHERE distance_m <= 500 AND distances.station_id < other_id
GROUP BY ALL
HAVING common_slots >= 144
