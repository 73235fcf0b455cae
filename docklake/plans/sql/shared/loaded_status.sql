-- The rows that loading status_polls appends, with their poll.
SELECT * EXCLUDE (record_index) FROM status_records
