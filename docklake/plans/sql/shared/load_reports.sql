-- Per feed: the rows that loading its polls appends, the newest of their stamps, and the deliveries it rejects.
WITH verdicts AS (
    SELECT feed, poll_id, fetched_at, reason, record_count FROM bike_verdicts
    UNION ALL SELECT 'weather', poll_id, fetched_at, reason, 1 FROM weather_verdicts
), deliveries AS (
    SELECT 'status' AS feed, poll_id FROM status_polls
    UNION ALL SELECT 'stations', poll_id FROM station_polls
    UNION ALL SELECT 'regions', poll_id FROM region_polls
    UNION ALL SELECT 'weather', poll_id FROM weather_polls
)
SELECT feed, coalesce(sum(record_count) FILTER (reason IS NULL), 0)::BIGINT AS rows_appended,
       count(reason) AS polls_rejected, max(fetched_at) FILTER (reason IS NULL AND record_count > 0) AS newest_at
FROM (SELECT unnest(['status', 'stations', 'regions', 'weather']) AS feed)
LEFT JOIN deliveries USING (feed)
LEFT JOIN verdicts USING (feed, poll_id)
GROUP BY feed
