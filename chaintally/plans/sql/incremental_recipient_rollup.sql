SELECT to_address, month, count(*) AS txn_count, sum(value) AS total_value, sum(gas)::BIGINT AS total_gas,
    sum(gas_price) AS total_gas_price
FROM parsed_txns
WHERE value IS NOT NULL AND gas IS NOT NULL AND gas_price IS NOT NULL AND month IS NOT NULL
GROUP BY ALL
