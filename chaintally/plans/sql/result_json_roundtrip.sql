SELECT 'status' AS analysis, position, category AS key_1, status AS key_2, total_value AS total, NULL::DOUBLE AS mean
FROM scam_status_summary
UNION ALL
SELECT 'monthly', (row_number() OVER (ORDER BY month))::INT, month, NULL, transaction_count, NULL
FROM monthly_transaction_count
UNION ALL
SELECT 'contracts', position, address, NULL, total_value, avg_gas FROM top_contracts_vs_avg_gas
