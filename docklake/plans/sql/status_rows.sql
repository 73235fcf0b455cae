SELECT * FROM loaded_status
