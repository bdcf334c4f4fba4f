SELECT c.address, sum(t.value) AS total_value
FROM ledger_txns t JOIN ledger_contracts c ON c.address = t.to_address
WHERE t.value IS NOT NULL
GROUP BY c.address
ORDER BY total_value DESC, c.address
LIMIT 10
