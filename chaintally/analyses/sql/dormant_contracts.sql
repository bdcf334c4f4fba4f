WITH usage AS (
    SELECT address, count(hash) AS call_count, coalesce(sum(value), 0) AS total_value,
        max(block_timestamp) AS last_timestamp
    FROM (SELECT DISTINCT address FROM ledger_contracts)
    LEFT JOIN distinct_txns ON address = to_address AND block_timestamp IS NOT NULL
    GROUP BY address
)
SELECT *, ((SELECT max(block_timestamp) FROM ledger_txns) - last_timestamp) // 86400 AS idle_days
FROM usage
WHERE call_count = 0 OR last_timestamp <= (SELECT max(block_timestamp) FROM ledger_txns) - 180 * 86400
