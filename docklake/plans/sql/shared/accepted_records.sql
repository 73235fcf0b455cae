-- The records of accepted bike-feed polls, each poll once.
SELECT *
FROM bike_fields
JOIN bike_verdicts USING (feed, poll_id)
WHERE reason IS NULL
