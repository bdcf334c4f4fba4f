WITH lost AS (
    SELECT split_part(line, ',', 1) AS address,
        max(len(string_split(split_part(line, '"', 2), ',')))::INT AS selector_count
    FROM contract_lines
    WHERE regexp_full_match(line, '[^",]*,[^",]*,"[^"]*,[^"]*",[^",]*,[^",]*,[^",]*')
    GROUP BY address
)
SELECT address, selector_count, count(t.value) AS txn_count, coalesce(sum(t.value), 0) AS total_value
FROM lost LEFT JOIN parsed_txns t ON t.to_address = lost.address
WHERE address NOT IN (SELECT split_part(line, ',', 1) FROM contract_lines WHERE len(string_split(line, ',')) = 6)
GROUP BY ALL
