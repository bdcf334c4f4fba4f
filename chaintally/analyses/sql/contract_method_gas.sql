SELECT to_address AS address,
    CASE WHEN length(input) >= 10 THEN input[1:10] ELSE '' END AS selector,
    count(*) AS call_count,
    sum(gas)::BIGINT AS total_gas,
    sum(gas) / count(*) AS avg_gas,
    list(gas ORDER BY gas)[(count(*) + 1) // 2] AS median_gas,
    max(gas) AS max_gas,
    sum(gas) / nullif(sum(sum(gas)) OVER (PARTITION BY to_address), 0) AS gas_share
FROM distinct_txns
WHERE gas IS NOT NULL AND to_address IN (SELECT address FROM ledger_contracts)
GROUP BY to_address, selector
