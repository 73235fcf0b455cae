SELECT feed, poll_id, source_id, fetched_at, strlen(body)::INT AS body_bytes, json_types.json_type
FROM all_polls
LEFT JOIN strict_json USING (body)
LEFT JOIN json_types ON kind = json_type(document)
WHERE error IS NULL AND (http_status BETWEEN 400 AND 599) IS NOT TRUE
