SELECT * FROM flatten_scam_reports
