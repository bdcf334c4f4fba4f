WITH lists AS (
    SELECT 'contracts' AS list_name, address FROM ledger_contracts
    UNION ALL
    SELECT 'scams', address FROM scam_listings
), pairs AS (
    SELECT list_name, month, value, row_number() OVER (PARTITION BY list_name, hash) = 1 AS is_first
    FROM dated_txns JOIN lists ON address = to_address
    WHERE value IS NOT NULL AND month IS NOT NULL
)
SELECT list_name, month, count(*) AS reported_count, sum(value) AS reported_value,
    count(*) FILTER (is_first) AS true_count, sum(value) FILTER (is_first) AS true_value
FROM pairs
GROUP BY ALL
