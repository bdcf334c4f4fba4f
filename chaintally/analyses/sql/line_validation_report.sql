WITH outcomes AS (
    SELECT raw.file_name, len(string_split(line, ',')) = 19 AS whole, parsed.line_id IS NOT NULL AS is_data,
        unnest(['block_time', 'block_size', 'block_shape']) AS rule_name,
        unnest([month IS NOT NULL AND transaction_count IS NOT NULL, size IS NOT NULL, true]) AS readable
    FROM block_lines raw LEFT JOIN parsed_blocks parsed ON parsed.line_id = raw.line_id
    UNION ALL
    SELECT raw.file_name, len(string_split(line, ',')) = 15, parsed.line_id IS NOT NULL,
        unnest(['txn_value', 'txn_time', 'txn_gas']),
        unnest([
            value IS NOT NULL,
            value IS NOT NULL AND month IS NOT NULL,
            value IS NOT NULL AND month IS NOT NULL AND gas IS NOT NULL AND gas_price IS NOT NULL
        ])
    FROM txn_lines raw LEFT JOIN parsed_txns parsed ON parsed.line_id = raw.line_id
    UNION ALL
    SELECT raw.file_name, len(string_split(line, ',')) = 6, parsed.line_id IS NOT NULL, 'contract_shape', true
    FROM contract_lines raw LEFT JOIN parsed_contracts parsed ON parsed.line_id = raw.line_id
    UNION ALL
    SELECT raw.file_name, len(string_split(line, ',')) = 4, parsed.line_id IS NOT NULL, 'scam_shape', true
    FROM scam_lines raw LEFT JOIN parsed_scams parsed ON parsed.line_id = raw.line_id
)
SELECT rule_name, file_name,
    count(*) FILTER (whole AND NOT is_data) AS headers,
    count(*) FILTER (NOT whole) AS wrong_field_count,
    count(*) FILTER (is_data AND NOT readable) AS bad_number,
    count(*) FILTER (is_data AND readable) AS accepted
FROM outcomes
GROUP BY ALL
