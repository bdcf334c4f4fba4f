WITH texts AS (
    SELECT month,
        unnest(['sha3_uncles', 'logs_bloom', 'transactions_root', 'state_root', 'receipts_root']) AS column_name,
        unnest([sha3_uncles, logs_bloom, transactions_root, state_root, receipts_root]) AS text
    FROM distinct_blocks
), measured AS (
    SELECT month, column_name, CASE WHEN text <> '' THEN (length(text) - 2) * 4 ELSE 0 END AS bits,
        row_number() OVER (PARTITION BY month, column_name, text) = 1 AS is_first
    FROM texts
)
SELECT month, column_name, count(*) AS block_count, sum(bits)::BIGINT AS total_bits,
    (sum(bits) FILTER (is_first))::BIGINT AS distinct_bits
FROM measured
GROUP BY ALL
