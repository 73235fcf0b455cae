WITH RECURSIVE sightings AS (
    SELECT station_id, 'external' AS kind, nullif(external_id, '') AS alias, max(_extracted_at) AS last_seen
    FROM station_information GROUP BY ALL
    UNION ALL
    SELECT station_id, 'legacy', nullif(legacy_id, ''), max(_extracted_at) FROM station_status GROUP BY ALL
), ids AS (
    SELECT station_id, max(last_seen) AS last_seen FROM sightings GROUP BY ALL
), reachable(station_id, other_id) AS (
    SELECT station_id, station_id FROM ids
    UNION
    SELECT reachable.station_id, b.station_id
    FROM reachable
    JOIN sightings a ON a.station_id = other_id
    JOIN sightings b USING (kind, alias)
)
SELECT own.station_id, own.last_seen, first(other_id ORDER BY other.last_seen DESC, other_id) AS current_id,
       count(*) AS group_size
FROM reachable
JOIN ids own USING (station_id)
JOIN ids other ON other.station_id = other_id
GROUP BY ALL
