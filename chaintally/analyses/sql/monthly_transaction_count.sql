SELECT month, sum(transaction_count)::BIGINT AS transaction_count
FROM dated_blocks
WHERE month IS NOT NULL AND transaction_count IS NOT NULL
GROUP BY month
