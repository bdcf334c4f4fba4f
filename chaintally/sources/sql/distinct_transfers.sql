-- Every transaction that moves value between two different addresses, once.
SELECT * FROM distinct_txns
WHERE value > 0 AND from_address <> '' AND to_address <> '' AND from_address <> to_address
