WITH pairs AS (
    SELECT t.month, l.id, t.value, r.status
    FROM distinct_txns t
    JOIN (SELECT DISTINCT id, address FROM scam_listings) l ON l.address = t.to_address
    LEFT JOIN feed_records r
        ON r.id = l.id AND r.status IS NOT NULL AND epoch_us(r.fetched_at) <= t.block_timestamp * 1000000
    WHERE t.value IS NOT NULL AND t.month IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY t.hash, l.id ORDER BY r.fetched_at DESC, r.feed_id DESC, r.status DESC) = 1
)
SELECT month, status, count(*) AS payment_count, count(DISTINCT id) AS scam_count, sum(value) AS total_value
FROM pairs
GROUP BY ALL
