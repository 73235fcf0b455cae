WITH columns_as_lists AS (
    SELECT 'station_status' AS table_name, *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS('^num_|^is_|^last_')::DOUBLE), []) FROM station_status) ON COLUMNS(*))
    UNION ALL
    SELECT 'station_information', *
    FROM (
        UNPIVOT (SELECT coalesce(list(COLUMNS('^(lat|lon|capacity)$')::DOUBLE), []) FROM station_information)
        ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'weather_readings', *
    FROM (
        UNPIVOT (
            SELECT coalesce(
                list(COLUMNS(* EXCLUDE (region_id, weather_main, weather_description, _extracted_at))::DOUBLE), []
            )
            FROM weather_readings
        ) ON COLUMNS(*)
    )
)
SELECT table_name, name AS column_name, len(value) AS row_count, len(value) - len(usable) AS missing_count,
       len(list_distinct(usable)) AS distinct_count,
       list_min(usable) AS min_value, list_max(usable) AS max_value, list_avg(usable) AS mean_value
FROM (SELECT *, [x + 0 FOR x IN value IF isfinite(x)] AS usable FROM columns_as_lists)
