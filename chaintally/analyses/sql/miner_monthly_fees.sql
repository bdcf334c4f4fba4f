SELECT b.miner, b.month,
    count(DISTINCT b.number) AS block_count,
    count(*) FILTER (t.hash IS NULL) AS empty_blocks,
    count(t.hash) AS txn_count,
    coalesce(sum(t.gas * t.gas_price::HUGEINT), 0)::DECIMAL(38, 0) AS offered_fees
FROM distinct_blocks b LEFT JOIN distinct_txns t ON t.block_number = b.number
WHERE b.month IS NOT NULL AND b.miner IS NOT NULL
GROUP BY b.miner, b.month
