SELECT month,
    CASE
        WHEN coalesce(to_address, '') = '' THEN 'creation'
        WHEN to_address IN (SELECT address FROM scam_listings) THEN 'scam'
        WHEN to_address IN (SELECT address FROM ledger_contracts) THEN 'contract'
        ELSE 'plain'
    END AS kind,
    count(*) AS txn_count,
    coalesce(sum(value), 0) AS total_value,
    coalesce(sum(gas), 0)::BIGINT AS total_gas,
    sum(gas_price)::TEXT::DOUBLE / count(gas_price) AS avg_gas_price,
    count(*) / sum(count(*)) OVER (PARTITION BY month) AS txn_share
FROM distinct_txns
GROUP BY month, kind
