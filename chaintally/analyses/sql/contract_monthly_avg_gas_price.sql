SELECT month, sum(gas_price)::TEXT::DOUBLE / count(*) AS avg_gas_price FROM contract_call_pairs GROUP BY month
