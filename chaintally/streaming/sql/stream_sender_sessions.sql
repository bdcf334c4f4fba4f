WITH pauses AS (
    SELECT *, block_timestamp - lag(block_timestamp) OVER (PARTITION BY from_address ORDER BY block_timestamp) AS pause
    FROM distinct_txns
    WHERE block_timestamp IS NOT NULL AND from_address <> ''
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY from_address ORDER BY block_timestamp) AS burst
    FROM pauses
)
SELECT from_address, min(block_timestamp) AS first_timestamp, max(block_timestamp) AS last_timestamp,
    count(*) AS txn_count, coalesce(sum(value), 0) AS total_value, coalesce(sum(gas), 0)::BIGINT AS total_gas
FROM numbered
GROUP BY from_address, burst
