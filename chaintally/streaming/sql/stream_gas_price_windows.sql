SELECT (block_timestamp // 21600 - steps_back) * 21600 AS window_start,
    count(*) AS txn_count,
    sum(gas)::BIGINT AS total_gas,
    sum(gas_price)::TEXT::DOUBLE / count(*) AS avg_gas_price,
    min(gas_price) AS min_gas_price,
    max(gas_price) AS max_gas_price
FROM (SELECT *, unnest([0, 1, 2, 3]) AS steps_back FROM ledger_txns)
WHERE gas IS NOT NULL AND gas_price IS NOT NULL AND block_timestamp IS NOT NULL
GROUP BY window_start
