-- The elements of each poll's array of records.
SELECT feed, poll_id, unnest(range(json_array_length(records)::BIGINT))::INT AS record_index,
       unnest(json_extract(records, '$[*]')) AS record, unnest(json_type(records, '$[*]')) AS kind
FROM bike_polls
WHERE json_type(records) = 'ARRAY'
