-- Every block row with its UTC month.
SELECT *, strftime(make_timestamp("timestamp" * 1000000), '%Y-%m') AS month
FROM ledger_blocks
