WITH payments AS (
    SELECT id, address, hash, from_address, value, block_timestamp,
        sum(value) OVER (PARTITION BY id ORDER BY block_timestamp) AS arrived,
        sum(value) OVER (PARTITION BY id) AS total
    FROM (SELECT DISTINCT id, address FROM scam_listings)
    LEFT JOIN distinct_txns ON address = to_address AND block_timestamp IS NOT NULL AND value > 0
)
SELECT id,
    count(DISTINCT address) AS address_count,
    count(hash) AS payment_count,
    coalesce(sum(value), 0) AS total_value,
    count(DISTINCT nullif(from_address, '')) AS victim_count,
    min(block_timestamp) AS first_timestamp,
    min(block_timestamp) FILTER (arrived >= total - arrived) AS half_timestamp,
    max(block_timestamp) AS last_timestamp
FROM payments
GROUP BY id
