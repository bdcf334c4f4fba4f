SELECT (row_number() OVER (ORDER BY sum(size) DESC, miner))::INT AS position, miner, sum(size)::BIGINT AS total_size
FROM parsed_blocks
WHERE size IS NOT NULL
GROUP BY miner
QUALIFY position <= 10
