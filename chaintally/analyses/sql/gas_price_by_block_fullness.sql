SELECT b.month,
    (least(b.gas_used::HUGEINT * 10 // b.gas_limit, 9) * 10)::INT AS full_percent,
    count(DISTINCT b.number) AS block_count,
    count(t.gas_price) AS txn_count,
    sum(t.gas_price)::TEXT::DOUBLE / count(t.gas_price) AS avg_gas_price
FROM distinct_blocks b LEFT JOIN distinct_txns t ON t.block_number = b.number
WHERE b.month IS NOT NULL AND b.gas_used IS NOT NULL AND b.gas_limit > 0
GROUP BY b.month, full_percent
