SELECT feed, poll_id, system_id::VARCHAR AS source_id, fetched_at, record_index,
       CASE WHEN kind = 'NULL' THEN 'null_record' WHEN has_key THEN 'null_key' ELSE 'absent_key' END AS problem
FROM bike_fields
JOIN bike_verdicts USING (feed, poll_id)
WHERE reason = 'null_key' AND record_id IS NULL
