WITH steps AS (
    SELECT from_address, nonce, lag(nonce, 1, -1) OVER (PARTITION BY from_address ORDER BY nonce) AS before
    FROM ledger_txns
    WHERE from_address <> '' AND nonce IS NOT NULL
)
SELECT from_address, before + 1 AS first_missing, nonce - 1 AS last_missing, nonce - 1 - before AS missing_count
FROM steps
WHERE nonce - 1 > before
