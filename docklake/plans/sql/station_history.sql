WITH kept AS (
    SELECT station_id, _extracted_at, struct_pack(name, lat, lon, capacity, region_id) AS details
    FROM station_information
    QUALIFY row_number() OVER (
        PARTITION BY station_id, _extracted_at
        ORDER BY capacity DESC NULLS LAST, name DESC NULLS LAST, region_id DESC NULLS LAST,
                 lat DESC NULLS LAST, lon DESC NULLS LAST
    ) = 1
), starts AS (
    SELECT *, count(*) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rows_left
    FROM kept
    WINDOW w AS (PARTITION BY station_id ORDER BY _extracted_at)
    QUALIFY details IS DISTINCT FROM lag(details) OVER w
)
SELECT station_id, (row_number() OVER w)::INT AS version, details.*, _extracted_at AS valid_from,
       lead(_extracted_at) OVER w AS valid_to, rows_left - lead(rows_left, 1, 0) OVER w AS snapshots
FROM starts
WINDOW w AS (PARTITION BY station_id ORDER BY _extracted_at)
