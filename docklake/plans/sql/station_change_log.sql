WITH texts AS (
    SELECT station_id, _extracted_at, field_name, max(text) AS text
    FROM (
        SELECT station_id, _extracted_at,
               unnest(['name', 'short_name', 'region_id', 'station_type', 'capacity', 'has_kiosk', 'rental_methods'])
                   AS field_name,
               unnest([name, short_name, region_id, station_type, capacity::VARCHAR, has_kiosk::VARCHAR,
                       if(rental_methods IS NULL, NULL,
                          coalesce(list_aggregate(list_sort(list_distinct(rental_methods)), 'string_agg', ','), ''))])
                   AS text
        FROM station_information
    )
    GROUP BY ALL
)
SELECT station_id, field_name, _extracted_at AS changed_at, lag(_extracted_at) OVER w AS previous_at,
       lag(text) OVER w AS old_value, text AS new_value
FROM texts
WINDOW w AS (PARTITION BY station_id, field_name ORDER BY _extracted_at)
QUALIFY previous_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
