WITH stock AS (
    SELECT DISTINCT ON (station_id) station_id, num_bikes_available
    FROM station_status
    ORDER BY _extracted_at DESC, num_bikes_available DESC NULLS LAST
), listed AS (
    SELECT DISTINCT ON (station_id) station_id, capacity AS docks, region_id
    FROM station_information
    ORDER BY _extracted_at DESC, capacity DESC NULLS LAST, region_id DESC NULLS LAST
), named AS (
    SELECT DISTINCT ON (region_id) region_id, name AS region_name
    FROM system_regions
    ORDER BY _extracted_at DESC, name DESC NULLS LAST
)
SELECT region_id, region_name, count(*) AS stations, sum(greatest(num_bikes_available, 0))::BIGINT AS bikes,
       sum(greatest(docks, 0))::BIGINT AS capacity, bikes / nullif(capacity, 0) AS fill_ratio
FROM stock
JOIN listed USING (station_id)
JOIN named USING (region_id)
GROUP BY region_id, region_name
