SELECT month,
    (row_number() OVER (ORDER BY month))::INT AS position,
    transaction_count,
    avg_value,
    scams.total_value AS scam_value,
    avg_gas_price AS contract_avg_gas_price,
    total_gas AS contract_gas,
    contracts.total_value AS contract_value
FROM monthly_transaction_count
FULL JOIN monthly_avg_value USING (month)
FULL JOIN scam_monthly_value scams USING (month)
FULL JOIN contract_monthly_avg_gas_price USING (month)
FULL JOIN contract_monthly_gas USING (month)
FULL JOIN contract_monthly_value contracts USING (month)
