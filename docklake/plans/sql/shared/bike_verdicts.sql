-- Each bike-feed poll with the first reason to reject it, if any.
SELECT feed, array_key, poll_id, system_id, fetched_at,
       count(record_index)::INT AS record_count, count(DISTINCT record_id)::INT AS id_count,
       CASE
           WHEN any_value(error) IS NOT NULL THEN 'transport'
           WHEN any_value(http_status) BETWEEN 400 AND 599 THEN 'http_status'
           WHEN NOT any_value(well_formed) THEN 'malformed_json'
           WHEN any_value(has_records) IS NOT TRUE THEN 'missing_path'
           WHEN bool_or(misfits) THEN 'type_mismatch'
           WHEN count(record_id) < count(record_index) THEN 'null_key'
       END AS reason
FROM (
    SELECT * EXCLUDE (body, document, envelope, records),
           document IS NOT NULL AS well_formed, json_type(records) = 'ARRAY' AS has_records
    FROM bike_polls
)
LEFT JOIN bike_fields USING (feed, poll_id)
GROUP BY feed, array_key, poll_id, system_id, fetched_at
