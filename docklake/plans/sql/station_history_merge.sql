WITH kept AS (
    SELECT station_id, _extracted_at, struct_pack(name, lat, lon, capacity, region_id) AS details
    FROM (
        SELECT * EXCLUDE (rental_uris) FROM station_information
        UNION ALL BY NAME SELECT * EXCLUDE (rental_uris) FROM loaded_stations
    )
    QUALIFY row_number() OVER (
        PARTITION BY station_id, _extracted_at
        ORDER BY capacity DESC NULLS LAST, name DESC NULLS LAST, region_id DESC NULLS LAST,
                 lat DESC NULLS LAST, lon DESC NULLS LAST
    ) = 1
), starts AS (
    SELECT * FROM kept
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY station_id ORDER BY _extracted_at)
)
SELECT station_id, _extracted_at AS valid_from,
       lead(_extracted_at) OVER (PARTITION BY station_id ORDER BY _extracted_at) AS valid_to,
       valid_to IS NULL AS is_current, details.*
FROM starts
