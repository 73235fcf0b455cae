WITH answers AS (
    SELECT *, row_number() OVER (PARTITION BY system_id ORDER BY fetched_at, poll_id)
              - row_number() OVER (PARTITION BY system_id, body ORDER BY fetched_at, poll_id) AS run
    FROM (SELECT DISTINCT * FROM status_polls)
    WHERE error IS NULL AND http_status BETWEEN 200 AND 299 AND body IS NOT NULL
)
SELECT system_id, first(poll_id ORDER BY fetched_at, poll_id) AS first_poll_id,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS polls
FROM answers
GROUP BY system_id, body, run
HAVING polls >= 3
