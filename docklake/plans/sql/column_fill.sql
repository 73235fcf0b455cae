SELECT feed, field_name AS column_name, count(*) AS records, count(field[field_name]) AS filled
FROM accepted_records
JOIN bike_columns USING (feed)
GROUP BY ALL
UNION ALL
SELECT 'weather', column_name, count(*), count(*) FILTER (is_filled)
FROM (
    UNPIVOT (
        SELECT COLUMNS(* EXCLUDE (poll_id, region_id, _extracted_at)) IS NOT NULL
        FROM (SELECT DISTINCT * FROM loaded_weather)
    ) ON COLUMNS(*) INTO NAME column_name VALUE is_filled
)
GROUP BY ALL
