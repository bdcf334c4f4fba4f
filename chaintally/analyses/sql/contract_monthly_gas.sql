SELECT month, sum(gas)::BIGINT AS total_gas FROM contract_call_pairs GROUP BY month
