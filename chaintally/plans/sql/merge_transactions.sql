WITH delivered AS (
    SELECT * FROM parsed_txns
    WHERE hash <> '' AND value IS NOT NULL AND gas IS NOT NULL AND gas_price IS NOT NULL AND month IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT hash, from_address, to_address, value, gas, gas_price, block_timestamp,
    CASE WHEN hash IN (SELECT hash FROM ledger_txns) THEN 'replaced' ELSE 'inserted' END AS action
FROM delivered
UNION ALL
SELECT hash, from_address, to_address, value, gas, gas_price, block_timestamp, 'kept'
FROM distinct_txns
WHERE hash NOT IN (SELECT hash FROM delivered)
