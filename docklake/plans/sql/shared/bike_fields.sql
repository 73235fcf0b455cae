-- Each record with its id, and its non-null values as a map of texts.
SELECT feed, poll_id, record_index, bike_records.kind,
       map_from_entries(list((field_name, value ->> '$')) FILTER (json_type <> 'null')) AS field,
       max(value ->> '$') FILTER (field_name = if(feed = 'regions', 'region_id', 'station_id')) AS record_id,
       bool_or(field_name = if(feed = 'regions', 'region_id', 'station_id')) AS has_key,
       bike_records.kind NOT IN ('OBJECT', 'NULL') OR bool_or(NOT fits) AS misfits
FROM bike_records
LEFT JOIN bike_values USING (feed, poll_id, record_index)
GROUP BY feed, poll_id, record_index, bike_records.kind
