SELECT feed, field_name, json_type, count(*) AS records, count(DISTINCT system_id) AS systems,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, declared
FROM bike_values
JOIN bike_polls USING (feed, poll_id)
GROUP BY ALL
