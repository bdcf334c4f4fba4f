SELECT (row_number() OVER (ORDER BY sum(value) DESC, address))::INT AS position, address, sum(value) AS total_value
FROM parsed_txns JOIN parsed_contracts ON address = to_address
WHERE value IS NOT NULL
GROUP BY address
QUALIFY position <= 10
