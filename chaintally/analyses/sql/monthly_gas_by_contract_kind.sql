SELECT month,
    CASE
        WHEN to_address IN (SELECT address FROM ledger_contracts WHERE is_erc721) THEN 'collectible'
        WHEN to_address IN (SELECT address FROM ledger_contracts WHERE is_erc20) THEN 'token'
        ELSE 'other'
    END AS kind,
    count(DISTINCT to_address) AS contract_count,
    count(*) AS call_count,
    sum(gas)::BIGINT AS total_gas,
    sum(gas) / nullif(sum(sum(gas)) OVER (PARTITION BY month), 0) AS gas_share
FROM distinct_txns
WHERE month IS NOT NULL AND gas IS NOT NULL AND to_address IN (SELECT address FROM ledger_contracts)
GROUP BY month, kind
