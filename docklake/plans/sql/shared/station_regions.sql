-- The region in each station's newest row, if it has one.
SELECT station_id, region_id
FROM station_information
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY _extracted_at DESC, region_id DESC NULLS LAST) = 1
    AND region_id IS NOT NULL
