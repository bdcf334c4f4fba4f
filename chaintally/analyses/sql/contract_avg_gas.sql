SELECT sum(gas) / count(*) AS avg_gas FROM contract_call_pairs HAVING count(*) > 0
