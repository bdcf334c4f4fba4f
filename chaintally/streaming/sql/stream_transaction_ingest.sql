SELECT hash, line_id, from_address, to_address, value, gas, gas_price, block_timestamp
FROM parsed_txns
WHERE hash <> '' AND value IS NOT NULL AND block_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hash ORDER BY received_at DESC, line_id DESC) = 1
