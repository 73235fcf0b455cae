WITH scheduled_runs AS (
    SELECT feed, source_id, epoch_us(fetched_at) // 600000000 AS slot, count(DISTINCT poll_id) AS polls,
           min(epoch_us(fetched_at) % 600000000) / 1e6 AS delay
    FROM all_polls
    WHERE feed IN ('status', 'weather')
    GROUP BY ALL
)
SELECT feed, source_id, DATE '1970-01-01' + (slot // 144)::INT AS poll_date, count(*) AS runs,
       max(slot) - min(slot) + 1 - count(*) AS missed_runs, count(*) FILTER (polls > 1) AS repeated_runs,
       count(*) FILTER (delay > 60) AS late_runs, avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM scheduled_runs
GROUP BY ALL
