SELECT feed, poll_id, system_id::VARCHAR AS source_id, fetched_at, record_index, path, json_type
FROM (
    SELECT feed, poll_id, record_index, field_name AS path, json_type FROM bike_values WHERE NOT fits
    UNION ALL
    SELECT feed, poll_id, record_index, '$', json_type
    FROM bike_records
    JOIN json_types USING (kind)
    WHERE json_type NOT IN ('object', 'null')
)
JOIN bike_verdicts USING (feed, poll_id)
WHERE reason = 'type_mismatch'
UNION ALL
SELECT 'weather', poll_id, region_id, fetched_at, 0, path, json_type
FROM weather_values
JOIN weather_verdicts USING (poll_id)
WHERE reason = 'type_mismatch' AND NOT fits
