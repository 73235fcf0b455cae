SELECT feed, poll_id, record_index, record_id FROM accepted_records
