SELECT feed, poll_id, source_id, fetched_at, if(error IS NULL, 'http_status', 'transport') AS reason, http_status, error
FROM all_polls
WHERE error IS NOT NULL OR http_status BETWEEN 400 AND 599
