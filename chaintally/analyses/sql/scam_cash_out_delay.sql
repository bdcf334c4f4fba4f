SELECT p.hash, p.to_address AS scam_address, p.value, o.hash AS out_hash, o.to_address AS out_address,
    o.block_timestamp - p.block_timestamp AS delay_seconds
FROM distinct_txns p
LEFT JOIN distinct_transfers o ON o.from_address = p.to_address AND o.block_timestamp >= p.block_timestamp
WHERE p.value > 0 AND p.block_timestamp IS NOT NULL AND p.to_address IN (SELECT address FROM scam_listings)
QUALIFY row_number() OVER (PARTITION BY p.hash ORDER BY o.block_timestamp, o.hash) = 1
