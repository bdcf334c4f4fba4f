WITH saved AS (
    SELECT 'monthly_transaction_count' AS analysis, transaction_count::DECIMAL(38, 0) AS total, NULL::DOUBLE AS mean
    FROM monthly_activity_job WHERE transaction_count IS NOT NULL
    UNION ALL SELECT 'monthly_avg_value', NULL, avg_value FROM monthly_activity_job WHERE avg_value IS NOT NULL
    UNION ALL SELECT 'top_contracts_by_value', total_value, NULL FROM top_contracts_job
    UNION ALL SELECT 'top_miners_by_size', total_size, NULL FROM top_miners_job
    UNION ALL SELECT 'block_overhead_bits', total_bits, NULL FROM block_overhead_job
    UNION ALL SELECT analysis, total, mean FROM contract_gas_job
    UNION ALL SELECT analysis, total_value, NULL FROM scam_value_job
), results AS (
    SELECT unnest([
        'monthly_transaction_count', 'monthly_avg_value', 'top_contracts_by_value', 'top_miners_by_size',
        'block_overhead_bits', 'contract_monthly_avg_gas_price', 'contract_monthly_gas', 'contract_monthly_value',
        'contract_avg_gas', 'top_contracts_avg_gas', 'scam_value_by_category', 'scam_value_by_category_month',
        'scam_value_by_category_status_month', 'scam_value_by_category_status', 'top_scam_by_value',
        'scam_monthly_value'
    ]) AS analysis
)
SELECT results.analysis, count(saved.analysis) AS pair_count,
    coalesce(sum(total)::TEXT::DOUBLE, sum(mean)) AS value_sum
FROM results LEFT JOIN saved ON saved.analysis = results.analysis
GROUP BY results.analysis
