-- The rows that loading region_polls appends, with their poll.
SELECT poll_id, field['region_id'] AS region_id, field['name'] AS name, fetched_at AS _extracted_at
FROM region_polls
JOIN accepted_records USING (poll_id, fetched_at)
WHERE feed = 'regions'
