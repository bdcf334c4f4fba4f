-- Every transaction row with its UTC day and month.
SELECT *,
    make_timestamp(block_timestamp * 1000000)::DATE AS day,
    strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month
FROM ledger_txns
