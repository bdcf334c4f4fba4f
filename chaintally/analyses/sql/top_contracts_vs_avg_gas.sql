SELECT (row_number() OVER (ORDER BY total_value DESC, address))::INT AS position,
    address, total_value, avg_gas,
    (SELECT overall.avg_gas FROM contract_avg_gas overall) AS overall_avg_gas
FROM top_contracts_avg_gas
