WITH found AS (
    SELECT block_number, count(DISTINCT hash) AS txns FROM ledger_txns WHERE block_number IS NOT NULL GROUP BY ALL
)
SELECT coalesce(b.number, f.block_number) AS block_number,
    b.transaction_count AS declared_count,
    coalesce(f.txns, 0) AS found_count,
    CASE
        WHEN b.number IS NULL THEN 'no_block'
        WHEN declared_count IS NULL THEN 'no_count'
        WHEN found_count < declared_count THEN 'too_few'
        WHEN found_count > declared_count THEN 'too_many'
    END AS finding
FROM distinct_blocks b FULL JOIN found f ON f.block_number = b.number
WHERE finding IS NOT NULL
