SELECT day,
    count(*) AS txn_count,
    sum(gas_price)::TEXT::DOUBLE / count(*) AS avg_gas_price,
    list(gas_price ORDER BY gas_price)[(count(*) + 1) // 2] AS median_gas_price,
    sum(gas * gas_price::HUGEINT)::TEXT::DOUBLE / nullif(sum(gas), 0) AS weighted_gas_price,
    (sum(sum(gas_price)) OVER week)::TEXT::DOUBLE / sum(count(*)) OVER week AS avg_gas_price_7d
FROM distinct_txns
WHERE gas IS NOT NULL AND gas_price IS NOT NULL AND day IS NOT NULL
GROUP BY day
WINDOW week AS (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
