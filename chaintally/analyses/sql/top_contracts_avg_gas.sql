SELECT address, sum(value) AS total_value, sum(gas) / count(*) AS avg_gas
FROM contract_call_pairs
GROUP BY address
ORDER BY total_value DESC, address
LIMIT 10
