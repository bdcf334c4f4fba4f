SELECT * EXCLUDE (file_name, received_at) FROM parsed_txns
