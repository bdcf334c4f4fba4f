SELECT first_missing, last_missing, last_missing - first_missing + 1 AS missing_count,
    (
        SELECT count(DISTINCT hash) FROM ledger_txns WHERE block_number BETWEEN first_missing AND last_missing
    ) AS txn_count
FROM (SELECT lag(number) OVER (ORDER BY number) + 1 AS first_missing, number - 1 AS last_missing FROM distinct_blocks)
WHERE first_missing <= last_missing
