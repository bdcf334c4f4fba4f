WITH counts AS (
    SELECT month, sum(transaction_count)::BIGINT AS transaction_count FROM parsed_blocks
    WHERE month IS NOT NULL AND transaction_count IS NOT NULL
    GROUP BY month
), means AS (
    SELECT month, sum(value)::TEXT::DOUBLE / count(*) AS avg_value FROM parsed_txns
    WHERE month IS NOT NULL AND value IS NOT NULL
    GROUP BY month
)
SELECT month, transaction_count, avg_value FROM counts FULL JOIN means USING (month)
