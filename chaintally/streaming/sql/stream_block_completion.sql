SELECT b.number AS block_number, b.miner, b.transaction_count,
    coalesce(sum(t.value), 0) AS total_value, coalesce(sum(t.gas), 0)::BIGINT AS total_gas
FROM distinct_blocks b LEFT JOIN distinct_txns t ON t.block_number = b.number
GROUP BY b.number, b.miner, b.transaction_count
HAVING count(t.hash) = b.transaction_count
