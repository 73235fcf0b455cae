WITH newest AS (
    SELECT * FROM station_information
    QUALIFY _extracted_at = max(_extracted_at) OVER (PARTITION BY station_id) AND region_id IS NOT NULL
), offers AS (
    SELECT region_id, station_id, 'method' AS kind, unnest(rental_methods) AS option_name FROM newest
    UNION SELECT region_id, station_id, 'service', unnest(eightd_station_services) FROM newest
    UNION SELECT region_id, station_id, 'platform',
                 unnest([e.key FOR e IN map_entries(rental_uris) IF e.value IS NOT NULL])
    FROM newest
)
SELECT region_id, kind, option_name, count(*) AS stations,
       count(*) / (SELECT count(DISTINCT station_id) FROM newest WHERE newest.region_id = offers.region_id)
           AS station_share
FROM offers
WHERE option_name IS NOT NULL
GROUP BY region_id, kind, option_name
