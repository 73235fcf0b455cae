SELECT feed, timezone('UTC', fetched_at)::DATE AS fetch_date, count(*) AS polls,
       count(*) FILTER (body IS NULL) AS null_bodies, count(*) FILTER (body = '') AS empty_bodies,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM all_polls
GROUP BY ALL
