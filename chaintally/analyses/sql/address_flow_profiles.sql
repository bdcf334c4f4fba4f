WITH sides AS (
    SELECT to_address AS address, from_address AS partner, true AS incoming, value, block_timestamp FROM distinct_txns
    UNION ALL
    SELECT from_address, to_address, false, value, block_timestamp FROM distinct_txns
)
SELECT address,
    address IN (SELECT c.address FROM ledger_contracts c) AS is_contract,
    count(*) FILTER (incoming) AS in_count,
    coalesce(sum(value) FILTER (incoming), 0) AS in_value,
    count(*) FILTER (NOT incoming) AS out_count,
    coalesce(sum(value) FILTER (NOT incoming), 0) AS out_value,
    count(DISTINCT partner) FILTER (incoming AND partner <> '') AS sender_count,
    count(DISTINCT partner) FILTER (NOT incoming AND partner <> '') AS recipient_count,
    min(block_timestamp) AS first_timestamp,
    max(block_timestamp) AS last_timestamp
FROM sides
WHERE address <> ''
GROUP BY address
