SELECT system_id, to_timestamp(epoch_us(fetched_at) // 3600000000 * 3600) AS hour_start, count(*) AS polls,
       count(*) FILTER (failed) AS failures,
       min(fetched_at) FILTER (failed) AS first_failure_at, max(fetched_at) FILTER (failed) AS last_failure_at
FROM (
    SELECT DISTINCT poll_id, system_id, fetched_at, error IS NOT NULL OR http_status BETWEEN 400 AND 599 AS failed
    FROM status_polls
)
GROUP BY ALL
HAVING failures >= 2
