SELECT month, sum(value) AS total_value FROM contract_call_pairs GROUP BY month
