SELECT * EXCLUDE (file_name) FROM parsed_blocks
