SELECT miner, sum(size)::BIGINT AS total_size
FROM ledger_blocks
WHERE size IS NOT NULL AND miner IS NOT NULL
GROUP BY miner
ORDER BY total_size DESC, miner
LIMIT 10
