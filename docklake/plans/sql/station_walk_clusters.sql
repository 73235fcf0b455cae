WITH RECURSIVE walks AS (
    SELECT station_id, other_id FROM distances WHERE distance_m <= 500
), reachable(station_id, other_id) AS (
    SELECT station_id, station_id FROM positions
    UNION
    SELECT reachable.station_id, walks.other_id FROM reachable JOIN walks ON walks.station_id = reachable.other_id
)
SELECT station_id, min(other_id) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) FROM walks WHERE walks.station_id = reachable.station_id) AS links
FROM reachable
GROUP BY station_id
