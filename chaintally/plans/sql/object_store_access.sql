SELECT * FROM all_reports_run
