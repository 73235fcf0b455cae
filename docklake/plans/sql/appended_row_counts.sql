SELECT feed, rows_appended, rows_appended AS rows_stored, polls_rejected FROM load_reports
