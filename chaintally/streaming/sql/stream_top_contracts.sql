SELECT (row_number() OVER (ORDER BY sum(value) DESC, address))::INT AS position, address, sum(value) AS total_value,
    count(*) AS pair_count, sum(gas) / count(*) AS avg_gas
FROM contract_call_pairs
GROUP BY address
QUALIFY position <= 10
