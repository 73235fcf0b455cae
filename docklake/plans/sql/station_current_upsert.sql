WITH best AS (
    SELECT station_id, is_new, _extracted_at, struct_pack(name, lat, lon, capacity, region_id) AS details
    FROM (
        SELECT * EXCLUDE (rental_uris), false AS is_new FROM station_information
        UNION ALL BY NAME SELECT * EXCLUDE (rental_uris), true AS is_new FROM loaded_stations
    )
    QUALIFY row_number() OVER (
        PARTITION BY station_id, is_new
        ORDER BY _extracted_at DESC, capacity DESC NULLS LAST, name DESC NULLS LAST, region_id DESC NULLS LAST,
                 lat DESC NULLS LAST, lon DESC NULLS LAST
    ) = 1
)
SELECT station_id, unnest(details), _extracted_at AS last_seen, outcome
FROM (
    SELECT *, CASE
                  WHEN NOT is_new THEN 'kept'
                  WHEN count(*) OVER station = 1 THEN 'inserted'
                  WHEN count(DISTINCT details) OVER station = 1 THEN 'confirmed'
                  ELSE 'changed'
              END AS outcome
    FROM best
    WINDOW station AS (PARTITION BY station_id)
    QUALIFY row_number() OVER (station ORDER BY _extracted_at DESC, is_new) = 1
)
