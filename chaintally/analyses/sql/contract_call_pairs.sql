-- Every transaction row that has all its numbers, once for each contract row of its recipient.
SELECT c.address, t.month, t.value, t.gas, t.gas_price
FROM dated_txns t JOIN ledger_contracts c ON c.address = t.to_address
WHERE t.value IS NOT NULL AND t.gas IS NOT NULL AND t.gas_price IS NOT NULL AND t.month IS NOT NULL
