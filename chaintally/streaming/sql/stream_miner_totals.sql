SELECT miner, count(*) AS block_count, sum(size)::BIGINT AS total_size, max("timestamp") AS last_timestamp
FROM distinct_blocks
WHERE size IS NOT NULL AND miner IS NOT NULL
GROUP BY miner
