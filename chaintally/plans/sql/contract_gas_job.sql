WITH pairs AS (
    SELECT address, month, value, gas, gas_price
    FROM parsed_txns JOIN parsed_contracts ON address = to_address
    WHERE value IS NOT NULL AND gas IS NOT NULL AND gas_price IS NOT NULL AND month IS NOT NULL
)
SELECT 'top_contracts_avg_gas' AS analysis, address AS group_key, sum(value) AS total, sum(gas) / count(*) AS mean,
    (row_number() OVER (ORDER BY sum(value) DESC, address))::INT AS position
FROM pairs GROUP BY address QUALIFY position <= 10
UNION ALL
SELECT 'contract_monthly_value', month, sum(value), NULL, (row_number() OVER (ORDER BY sum(value) DESC, month))::INT
FROM pairs GROUP BY month
UNION ALL
SELECT 'contract_monthly_avg_gas_price', month, NULL, sum(gas_price)::TEXT::DOUBLE / count(*), NULL
FROM pairs GROUP BY month
UNION ALL
SELECT 'contract_monthly_gas', month, sum(gas)::DECIMAL(38, 0), NULL, NULL FROM pairs GROUP BY month
UNION ALL
SELECT 'contract_avg_gas', 'key', NULL, sum(gas) / count(*), NULL FROM pairs HAVING count(*) > 0
