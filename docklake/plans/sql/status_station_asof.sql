WITH listed AS (
    SELECT * FROM station_information
    QUALIFY row_number() OVER (
        PARTITION BY station_id, _extracted_at
        ORDER BY capacity DESC NULLS LAST, name DESC NULLS LAST, region_id DESC NULLS LAST
    ) = 1
), named AS (
    SELECT region_id, _extracted_at, max(name) AS region_name FROM system_regions GROUP BY ALL
)
SELECT s.station_id, s._extracted_at, num_bikes_available, name AS station_name, capacity, listed.region_id, region_name
FROM station_status s
ASOF LEFT JOIN listed ON s.station_id = listed.station_id AND s._extracted_at >= listed._extracted_at
ASOF LEFT JOIN named ON listed.region_id = named.region_id AND s._extracted_at >= named._extracted_at
